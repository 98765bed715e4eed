"""Every query against its reference SQL run in DuckDB over the same tables."""

import pytest

from oracle import compare, duckdb_rows
from shipment_audit import jobs
from shipment_audit.sql import reference_sql

STATEMENTS = reference_sql(include_partial=True)
# Free-wording columns are left out of these statements; compare the rest.
LEADING_COLUMNS = {"alerts": 3, "executive_summary": 4}
# The dirty copy (nulls, repeated rows and keys) is checked on the core chain.
ODD_QUERIES = [
    "match_documents",
    "delivery_delay",
    "validation_summary",
    "outlier_summary",
    "score_shipments",
    "fraud_flags",
    "flagged_shipment_details",
    "report_kpis",
    "investigation_summary",
    "exposure_matrix",
    "delay_histogram",
    "invoice_difference_profile",
]


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    rows = df.collect()
    names, expected = duckdb_rows(folder, STATEMENTS[name])
    if name in LEADING_COLUMNS:
        k = LEADING_COLUMNS[name]
        rows = [r[:k] for r in rows]
    else:
        assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    problem = compare(rows, expected)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_matches_reference_sql_on_dirty_copy(spark, data_dir, name):
    _check(spark, f"{data_dir}/odd", name)
