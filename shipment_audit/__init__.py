"""Freight document reconciliation on Apache Spark.

Lorry receipts (what was dispatched), proofs of delivery (what arrived) and
invoices (what was billed) are matched on the shipment key.  Every matched row
is measured for quantity, billing, weight and delivery gaps, validated,
cleaned, scored for risk and explained; shipments are then screened by fraud
rules and summarised into carrier, driver, lane, financial and compliance
tables.  Every operator is a function from DataFrames to a lazy DataFrame
built from Spark's own expressions, so Catalyst plans the whole chain.
"""

from shipment_audit.settings import AuditSettings, DEFAULT_SETTINGS

__all__ = ["AuditSettings", "DEFAULT_SETTINGS"]
