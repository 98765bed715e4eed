"""Proposed header mappings against the mappings that partners have saved."""

import pytest

from shipment_audit import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_most_saved_mappings_are_found_again(spark, data_dir, scale):
    key = ["partner_id", "doc_type", "partner_column"]
    found = jobs.suggest_header_mappings(spark, f"{data_dir}/{scale}").toPandas()
    saved = spark.read.parquet(f"{data_dir}/{scale}/header_mappings.parquet").toPandas()
    assert not found.duplicated(key).any()
    assert not found.dropna().duplicated(["partner_id", "doc_type", "Suggested_Column"]).any()
    both = found.merge(saved, on=key)
    assert (both.Suggested_Column == both.standard_column).mean() >= 0.9
    assert found[found.partner_column == "Branch"].Suggested_Column.isna().all()
