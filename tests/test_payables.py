"""Payables against their reference SQL, and partner uploads against each partner's own figures."""

import random

import numpy as np
import pytest

from oracle import compare, duckdb_rows
from shipment_audit import jobs
from shipment_audit.operators.quantiles import quantiles_by_group
from shipment_audit.plans.partners import score_partners
from shipment_audit.sql import payables

STATEMENTS = {
    "settle_invoices": payables.SETTLE_INVOICES,
    "disputed_invoice_ageing": payables.DISPUTED_INVOICE_AGEING,
    "unmatched_documents": payables.UNMATCHED_DOCUMENTS,
    "audit_payments": payables.AUDIT_PAYMENTS,
    "claim_overbilling": payables.CLAIM_OVERBILLING,
    "accrue_unbilled_freight": payables.ACCRUE_UNBILLED_FREIGHT,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_dir, name, scale):
    found = getattr(jobs, name)(spark, f"{data_dir}/{scale}")
    columns, expected = duckdb_rows(f"{data_dir}/{scale}", STATEMENTS[name])
    assert found.columns == columns
    assert compare(found.collect(), expected) is None


def test_quantiles_by_group_are_exact(spark):
    random.seed(5)
    groups = {1: [random.choice([0.0, 7.5, random.random() * 1e6]) for _ in range(501)], 2: [3.0], 3: [1.0, 2.0, 4.0, 100.0], 4: [None]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g int, x double")
    found = {r.g: r.x_quantiles for r in quantiles_by_group(df, "g", ["x"], [0.25, 0.5, 0.75]).collect()}
    assert found == {g: pytest.approx(list(np.quantile(groups[g], [0.25, 0.5, 0.75]))) for g in (1, 2, 3)}


def test_partners_do_not_mix(spark):
    # Made-up files: both partners use the key 000001, and the second names its columns in its own way.
    files = {
        (1, 10, "LR"): ["Shipment_ID,Package_Count,Freight", "000001,5,900"],
        (2, 10, "POD"): ["Shipment_ID,Received_Packages,Status", "000001,3,Delivered"],
        (3, 20, "LR"): ["consignment,Freight,Package_Count", "000001,400,9", "000001,1"],
        (4, 20, "INVOICE"): ["Shipment_ID,Total_Invoice_Amount", "000001,450"],
    }
    lines = [(*file, n, line) for file, texts in files.items() for n, line in enumerate(texts, 1)]
    uploads = spark.createDataFrame(lines, "upload_id bigint, partner_id bigint, doc_type string, line_no int, line string")
    mappings = spark.createDataFrame([(20, "LR", "consignment", "Shipment_ID")], "partner_id bigint, doc_type string, partner_column string, standard_column string")
    found = {r.partner_id: r for r in score_partners(uploads, mappings).collect()}
    assert (found[10].Shipment_ID, found[10].Quantity_Difference, found[10].Invoice_Difference) == ("000001", 2.0, 0.0)
    assert (found[20].Shipment_ID, found[20].Quantity_Difference, found[20].Invoice_Difference) == ("000001", 0.0, 50.0)
