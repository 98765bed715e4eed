"""Runnable audit queries: each takes a Spark session and a data folder.

The folder holds the document tables as Parquet datasets named
`lorry_receipts`, `delivery_proofs`, `freight_invoices` and `csv_uploads`.
Every function reads whole tables and returns a lazy DataFrame; only the
scoring stage (quartiles of the batch) and report publishing run Spark jobs
while the plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_audit import schemas
from shipment_audit.operators import clean, fraud, header_names, insights, payables, transit, validate, views
from shipment_audit.plans import partners
from shipment_audit.plans.scoring import ScoredBatch, measure, prepare, score_shipments as _score
from shipment_audit.plans.storage import materialize, publish_tables, shared_work_folder
from shipment_audit.settings import DEFAULT_SETTINGS, AuditSettings
from shipment_audit.sources import read_documents
from shipment_audit.sources.documents import UPLOADS_TABLE
from shipment_audit.sources.uploads import acceptance_report, parse_uploads, quarantined_lines, read_csv_uploads

IDS = schemas.ROW_IDS


def _measured(spark: SparkSession, folder: str) -> DataFrame:
    return measure(read_documents(spark, folder))


def scored_batch(spark: SparkSession, folder: str, settings: AuditSettings = DEFAULT_SETTINGS, columns=None) -> ScoredBatch:
    """Score the documents stored under `folder`; with `columns`, only those next to the shipment key and the measures."""
    return _score(read_documents(spark, folder), settings, columns=columns)


def _scored(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The scored table; with `columns`, only those next to the shipment key, the measures and the risk."""
    return _score(read_documents(spark, folder), columns=columns or None).scored


def _scored_and_flags(spark: SparkSession, folder: str, *columns: str):
    """The scored table, and its fraud flags written once for all that read them."""
    scored = _scored(spark, folder, *fraud.FLAG_COLUMNS, *columns)
    return scored, materialize(fraud.fraud_flags(scored), "fraud-flags")


# --- uploads -------------------------------------------------------------


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv_uploads(spark, f"{folder}/{UPLOADS_TABLE}.parquet")


def _published(spark: SparkSession, name: str, **tables: DataFrame) -> DataFrame:
    """Publish tables together in the shared work folder and read back the one called `name`."""
    return spark.read.parquet(f"{publish_tables(tables, f'{shared_work_folder(spark)}/{name}')}/{name}")


def load_lorry_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "lorry_receipts", lorry_receipts=parse_uploads(_uploads(spark, folder)).lr)


def load_delivery_proofs(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "delivery_proofs", delivery_proofs=parse_uploads(_uploads(spark, folder)).pod)


def load_freight_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "freight_invoices", freight_invoices=parse_uploads(_uploads(spark, folder)).invoice)


def quarantined_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "quarantine", quarantine=parse_uploads(_uploads(spark, folder)).quarantine)


def upload_acceptance_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every uploaded file lost on loading."""
    return acceptance_report(_uploads(spark, folder))


def suggest_header_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Propose the document column for every column name in the partners' files."""
    uploads, mappings = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("partner_uploads", "header_mappings"))
    return header_names.suggest_header_mappings(uploads, mappings)


def reconcile_partner_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Score every partner's uploads as a batch of its own; publish the rows and the quarantined lines."""
    uploads = spark.read.parquet(f"{folder}/partner_uploads.parquet")
    scored = partners.score_partners(uploads, spark.read.parquet(f"{folder}/header_mappings.parquet"))
    tables = {"scored": scored, "quarantine": quarantined_lines(uploads, partners.FILE)}
    return spark.read.parquet(f"{publish_tables(tables, f'{shared_work_folder(spark)}/partners')}/scored")


# --- payables ----------------------------------------------------------------


def settle_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Payment decision of every distinct invoice."""
    return payables.settle_invoices(read_documents(spark, folder, keep_arrival=True))


def disputed_invoice_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Open payables in dispute on the day of the latest booking, per vendor and days overdue."""
    return payables.disputed_ageing(spark.read.parquet(f"{folder}/invoice_payables.parquet"), settle_invoices(spark, folder))


def audit_payments(spark: SparkSession, folder: str) -> DataFrame:
    """What the documents known on the day of each payment said about paying it."""
    return payables.audit_payments(read_documents(spark, folder, keep_arrival=True), spark.read.parquet(f"{folder}/invoice_payables.parquet"))


def claim_overbilling(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments billed for more than their receipt in total, and what to claim back."""
    return payables.claim_overbilling(read_documents(spark, folder, keep_arrival=True), spark.read.parquet(f"{folder}/invoice_payables.parquet"))


def accrue_unbilled_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Freight delivered but not yet billed, per carrier at the end of every month."""
    return payables.accrue_unbilled_freight(read_documents(spark, folder, keep_arrival=True))


def unmatched_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery proofs and invoices that no receipt matches."""
    return payables.unmatched_documents(read_documents(spark, folder))


# --- matching and measures -------------------------------------------------


def match_documents(spark: SparkSession, folder: str) -> DataFrame:
    from shipment_audit.operators.reconcile import match_documents as match

    docs = read_documents(spark, folder)
    return match(docs.lr, docs.pod, docs.invoice)


def _measure_view(spark, folder, column):
    return _measured(spark, folder).select(*IDS, column)


def quantity_difference(spark: SparkSession, folder: str) -> DataFrame:
    return _measure_view(spark, folder, "Quantity_Difference")


def expected_amount(spark: SparkSession, folder: str) -> DataFrame:
    return _measure_view(spark, folder, "Expected_Amount")


def invoice_difference(spark: SparkSession, folder: str) -> DataFrame:
    return _measure_view(spark, folder, "Invoice_Difference")


def weight_difference(spark: SparkSession, folder: str) -> DataFrame:
    return _measure_view(spark, folder, "Weight_Difference")


def delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    return _measure_view(spark, folder, "Delivery_Delay_Days")


def missing_signature(spark: SparkSession, folder: str) -> DataFrame:
    return _measure_view(spark, folder, "Missing_Signature")


def missing_pod(spark: SparkSession, folder: str) -> DataFrame:
    return _measure_view(spark, folder, "POD_Missing")


# --- validation and cleaning ---------------------------------------------------


def validate_charges(spark: SparkSession, folder: str) -> DataFrame:
    out = validate.validate_charges(_measured(spark, folder))
    return out.select(*IDS, *validate.CHARGES, *[f"_valid_{c}" for c in validate.CHARGES])


def validate_invoice_cap(spark: SparkSession, folder: str) -> DataFrame:
    out = validate.validate_invoice_cap(_measured(spark, folder))
    return out.select(*IDS, "Invoice_Difference", "_invoice_diff_over_cap")


def validate_delay(spark: SparkSession, folder: str) -> DataFrame:
    out = validate.validate_delay(_measured(spark, folder))
    return out.select(*IDS, "Delivery_Delay_Days", "_delay_out_of_bounds")


def validate_weight(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_weight(_measured(spark, folder)).select(*IDS, "_weight_mismatch_high")


def validate_packages(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_packages(_measured(spark, folder)).select(*IDS, "_package_inconsistent")


def validation_flagged(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate(_measured(spark, folder)).select(*IDS, "_validation_flagged")


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validation_summary(_measured(spark, folder))


def clamp_bounds(spark: SparkSession, folder: str) -> DataFrame:
    limits = clean.clamp_limits(DEFAULT_SETTINGS.bounds)
    return clean.clamp_bounds(_measured(spark, folder)).select(*IDS, *limits.keys())


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    filled = clean.fill_missing(clean.clamp_bounds(_measured(spark, folder)))
    return filled.select(*IDS, *clean.FILLED_COLUMNS)


def clip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    batch = scored_batch(spark, folder, columns=IDS)
    clipped = clean.clip_to_fences(batch.filled, batch.fences)
    return clipped.select(*IDS, *clean.CLIPPED_COLUMNS)


def outlier_summary(spark: SparkSession, folder: str) -> DataFrame:
    batch = scored_batch(spark, folder, columns=["Status"])
    return clean.outlier_summary(batch.filled, batch.fences)


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    filled = prepare(_measured(spark, folder))
    return clean.approximate_outlier_fences(filled)


def strip_flags(spark: SparkSession, folder: str) -> DataFrame:
    validated = validate.validate(_measured(spark, folder))
    return clean.stripped_columns(spark, validated)


# --- scoring -----------------------------------------------------------------


def score_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the scored table next to its validation and outlier summaries."""
    batch = scored_batch(spark, folder)
    return _published(
        spark,
        "scored",
        scored=batch.scored,
        validation_summary=batch.violations,
        outlier_summary=clean.outlier_summary(batch.filled, batch.fences),
    )


def risk_score(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, *IDS).select(*IDS, "Risk_Score")


def risk_level(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, *IDS).select(*IDS, "Risk_Level")


def recommended_action(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, *IDS).select(*IDS, "Recommended_Action")


def investigation(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, *IDS).select(
        *IDS,
        "Investigation.Detected_Issues",
        "Investigation.Operational_Impact",
        "Investigation.Financial_Risk",
        "Investigation.Suggested_Action",
    )


# --- fraud -------------------------------------------------------------------


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.duplicate_invoices(_scored(spark, folder, *IDS, "Transport_Company", "Total_Invoice_Amount")).select(*IDS, "Transport_Company", "Total_Invoice_Amount")


def repeat_driver_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.repeat_driver_anomalies(_scored(spark, folder, *IDS, "Driver_Name")).select(*IDS, "Driver_Name", "Risk_Level")


def repeat_carrier_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.repeat_carrier_mismatches(_scored(spark, folder, *IDS, "Transport_Company")).select(*IDS, "Transport_Company")


def cost_inflation(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.cost_inflation(_scored(spark, folder, *IDS, "Total_Invoice_Amount")).select(*IDS, "Expected_Amount", "Total_Invoice_Amount")


def repeat_missing_pod(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.repeat_missing_pod(_scored(spark, folder, *IDS, "Transport_Company", "Driver_Name")).select(*IDS, "Transport_Company", "Driver_Name")


def fraud_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, "fraud_flags", fraud_flags=fraud.fraud_flags(_scored(spark, folder, *fraud.FLAG_COLUMNS)))


def repeated_invoice_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.repeated_invoice_patterns(_scored(spark, folder, "Invoice_ID", "Transport_Company", "Total_Invoice_Amount"))


def flagged_shipment_details(spark: SparkSession, folder: str) -> DataFrame:
    scored, flags = _scored_and_flags(spark, folder, *IDS)
    return fraud.flagged_shipment_details(scored, flags)


# --- profiles, KPIs and findings -------------------------------------------------


def carrier_risk(spark: SparkSession, folder: str) -> DataFrame:
    return insights.carrier_risk(_scored(spark, folder, "Transport_Company"))


def driver_risk(spark: SparkSession, folder: str) -> DataFrame:
    return insights.driver_risk(_scored(spark, folder, "Driver_Name"))


def lane_risk(spark: SparkSession, folder: str) -> DataFrame:
    return insights.lane_risk(_scored(spark, folder, "Origin", "Destination"))


def exposure_by_carrier_lane(spark: SparkSession, folder: str) -> DataFrame:
    return insights.exposure_by_carrier_lane(_scored(spark, folder, "Transport_Company", "Origin", "Destination"))


def suspicious_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return insights.suspicious_carriers(_scored(spark, folder, "Transport_Company"))


def delay_trends(spark: SparkSession, folder: str) -> DataFrame:
    return insights.delay_trends(_scored(spark, folder, "Dispatch_Date"))


def pod_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return insights.pod_compliance(_scored(spark, folder, "Status"))


def investigation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return insights.investigation_summary(_scored(spark, folder, "Transport_Company", "Origin", "Destination", "Status"))


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return insights.executive_kpis(_scored(spark, folder, "Transport_Company", "Origin", "Destination", "Status"))


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return insights.overview_kpis(_scored(spark, folder, "Transport_Company", "Origin", "Destination", "Status"))


def report_kpis(spark: SparkSession, folder: str) -> DataFrame:
    scored, flags = _scored_and_flags(spark, folder, "Origin", "Destination", "Status")
    return insights.report_kpis(scored, flags)


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return insights.risk_distribution(_scored(spark, folder, "Status"))


def exposure_by_risk_level(spark: SparkSession, folder: str) -> DataFrame:
    return insights.exposure_by_risk_level(_scored(spark, folder, "Status"))


def charge_composition(spark: SparkSession, folder: str) -> DataFrame:
    return insights.charge_composition(_scored(spark, folder, "Freight_Charge", "Fuel_Surcharge", "Tax"))


def exposure_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return insights.exposure_matrix(_scored(spark, folder, "Transport_Company", "Origin", "Destination"))


def top_exposure_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_exposure_matrix(insights.exposure_by_carrier_lane(_scored(spark, folder, "Transport_Company", "Origin", "Destination")))


def carrier_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return insights.carrier_leaderboard(_scored(spark, folder, "Transport_Company"))


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    return insights.route_summary(_scored(spark, folder, "Origin", "Destination"))


def cost_leakage(spark: SparkSession, folder: str) -> DataFrame:
    return insights.cost_leakage(_scored(spark, folder, "Status"))


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.alerts(_scored(spark, folder, "Transport_Company", "Origin", "Destination", "Status"))


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return insights.delay_histogram(_scored(spark, folder, "Status"))


def invoice_difference_profile(spark: SparkSession, folder: str) -> DataFrame:
    return insights.invoice_difference_profile(_scored(spark, folder, "Status"))


def approx_invoice_difference_profile(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_invoice_difference_profile(_scored(spark, folder, "Status"))


def fraud_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.fraud_severity_counts(fraud.fraud_flags(_scored(spark, folder, *fraud.FLAG_COLUMNS)))


def fraud_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return insights.fraud_reason_counts(fraud.fraud_flags(_scored(spark, folder, *fraud.FLAG_COLUMNS)))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    scored, flags = _scored_and_flags(spark, folder, "Origin", "Destination", "Status")
    return insights.executive_summary(insights.report_kpis(scored, flags), insights.investigation_summary(scored))


def carrier_monthly_risk(spark: SparkSession, folder: str) -> DataFrame:
    return insights.carrier_monthly_risk(_scored(spark, folder, "Transport_Company", "Dispatch_Date"))


def lane_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return insights.lane_delay_profile(_measured(spark, folder))


# --- row views and rankings ---------------------------------------------------------


def risk_table(spark: SparkSession, folder: str) -> DataFrame:
    return views.risk_table(_scored(spark, folder, *IDS, "Origin", "Destination", "Transport_Company", "Driver_Name", "Package_Count", "Received_Packages", "Total_Invoice_Amount"))


def shipment_ids(spark: SparkSession, folder: str) -> DataFrame:
    return views.shipment_ids(_scored(spark, folder, "Status"))


def shipment_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Detail card of the batch's first shipment key (smallest in text order)."""
    scored = _scored(spark, folder, *IDS, "Origin", "Destination", "Material", "Transport_Company", "Driver_Name", "Vehicle_Number")
    first_key = scored.agg(F.min("Shipment_ID")).scalar()
    return views.shipment_detail(scored, first_key)


def missing_proof(spark: SparkSession, folder: str) -> DataFrame:
    return views.missing_proof(_scored(spark, folder, *IDS, "Transport_Company", "Status", "Signature_Available"))


def delivery_points(spark: SparkSession, folder: str) -> DataFrame:
    return views.delivery_points(_scored(spark, folder, "Latitude", "Longitude"))


def shipment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return views.shipment_timeline(_scored(spark, folder, *IDS, "Dispatch_Date", "Delivery_Date"))


def investigation_queue(spark: SparkSession, folder: str) -> DataFrame:
    return views.investigation_queue(_scored(spark, folder, *IDS))


def riskiest_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return views.riskiest_carriers(insights.carrier_risk(_scored(spark, folder, "Transport_Company")))


def best_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return views.best_carriers(insights.carrier_risk(_scored(spark, folder, "Transport_Company")))


def slowest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return views.slowest_routes(insights.route_summary(_scored(spark, folder, "Origin", "Destination")))


def riskiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return views.riskiest_routes(insights.route_summary(_scored(spark, folder, "Origin", "Destination")))


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return views.busiest_routes(insights.route_summary(_scored(spark, folder, "Origin", "Destination")))


def riskiest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return views.riskiest_drivers(insights.driver_risk(_scored(spark, folder, "Driver_Name")))


def most_mismatched_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return views.most_mismatched_carriers(_scored(spark, folder, "Transport_Company"))


def slowest_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return views.slowest_carriers(_scored(spark, folder, "Transport_Company"))


def exposure_preview(spark: SparkSession, folder: str) -> DataFrame:
    return views.exposure_preview(insights.exposure_by_carrier_lane(_scored(spark, folder, "Transport_Company", "Origin", "Destination")))


# --- published batch outputs ------------------------------------------------------


def reconcile_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the upload batch job into the shared work folder and read back its rows."""
    from shipment_audit.plans.batch import reconcile_uploads
    from shipment_audit.plans.storage import new_token, shared_work_folder

    out_dir = f"{shared_work_folder(spark)}/reconcile_batch-{new_token()}"
    result = reconcile_uploads(_uploads(spark, folder), out_dir)
    return spark.read.parquet(result.tables["reconciled"])


def report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report of the batch under `folder` and list the tables written."""
    from shipment_audit.plans.report import publish_report
    from shipment_audit.plans.storage import new_token, shared_work_folder

    scored, flags = _scored_and_flags(spark, folder, "Origin", "Destination", "Dispatch_Date", "Status")
    out_dir = f"{shared_work_folder(spark)}/report-{new_token()}"
    _, written = publish_report(scored, flags, out_dir)
    return written


# --- incremental matching ------------------------------------------------------------


def stream_match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the three document tables into a fresh match store; return its final table."""
    from shipment_audit.plans.storage import new_token, shared_work_folder
    from shipment_audit.streaming.jobs import stream_documents
    from shipment_audit.streaming.store import MatchedStore

    root = f"{shared_work_folder(spark)}/stream_match-{new_token()}"
    store = MatchedStore(spark, f"{root}/store")
    query = stream_documents(spark, folder, store, f"{root}/checkpoint")
    query.awaitTermination()
    return store.current()


def upsert_matched_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the documents day by day to a fresh match store; return its final table."""
    from shipment_audit.plans.storage import new_token, shared_work_folder
    from shipment_audit.streaming.jobs import arriving_documents, stage_arrivals, upsert_daily
    from shipment_audit.streaming.store import MatchedStore

    root = f"{shared_work_folder(spark)}/upsert-{new_token()}"
    store = MatchedStore(spark, f"{root}/store")
    staged = stage_arrivals(arriving_documents(spark, folder), f"{root}/arrivals")
    upsert_daily(store, staged)
    return store.current()


def forecast_transit_days(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and latest transit days of every receipt, learned from earlier deliveries."""
    return transit.forecast_transit_days(read_documents(spark, folder, keep_arrival=True))


def learned_fraud_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Learned fraud probability per shipment (logistic regression on the batch)."""
    from shipment_audit.operators import learned

    scored, flags = _scored_and_flags(spark, folder, *schemas.MATCHED_COLUMNS)
    # Training iterates over the features many times: write them once.
    features = materialize(learned.fraud_features(scored, flags), "fraud_features")
    model = learned.train_fraud_model(features)
    return learned.learned_fraud_risk(features, model)
