"""Hand-computed answers for the rules of matching, cleaning, scoring and fraud."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from helpers import documents
from shipment_audit.operators import clean, insights, quantiles
from shipment_audit.operators.reconcile import match_documents
from shipment_audit.plans.scoring import measure, prepare, score_shipments
from shipment_audit.plans.storage import materialize
from shipment_audit.sources import read_documents


def _scored(spark, **docs):
    return score_shipments(documents(spark, **docs)).scored


def test_receipt_without_proof_or_invoice(spark):
    m = measure(documents(spark, lr=[{"Shipment_ID": "S1", "Package_Count": 40.0, "Freight": 500.0}])).first()
    assert m["Quantity_Difference"] == 40.0
    assert m["Delivery_Delay_Days"] == 0.0
    assert m["Missing_Signature"] is False
    assert m["POD_Missing"] is True
    assert m["Invoice_Difference"] == 500.0


def test_null_keys_match_nothing_and_duplicates_multiply(spark):
    docs = documents(
        spark,
        lr=[{"Shipment_ID": None}, {"Shipment_ID": "S1"}],
        pod=[{"Shipment_ID": None, "Delivery_ID": "D0"}, {"Shipment_ID": "S1", "Delivery_ID": "D1"},
             {"Shipment_ID": "S1", "Delivery_ID": "D2"}],
        invoice=[{"Shipment_ID": "S1", "Invoice_ID": "I1"}, {"Shipment_ID": "s1", "Invoice_ID": "I9"}],
    )
    rows = match_documents(docs.lr, docs.pod, docs.invoice).collect()
    assert len(rows) == 3
    assert [r["Delivery_ID"] for r in rows if r["Shipment_ID"] is None] == [None]
    assert sorted(r["Delivery_ID"] for r in rows if r["Shipment_ID"] == "S1") == ["D1", "D2"]
    assert {r["Invoice_ID"] for r in rows if r["Shipment_ID"] == "S1"} == {"I1"}


def test_matching_reads_no_column_that_is_not_asked_for(spark):
    docs = documents(spark, lr=[{"Shipment_ID": "S1", "Material": "Steel"}])
    keys = match_documents(docs.lr, docs.pod, docs.invoice).select("Shipment_ID", "Delivery_ID")
    plan = keys._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Material#") <= 1  # only where the table lists its columns


def test_a_crowded_key_is_matched_by_several_tasks(spark):
    docs = documents(
        spark,
        lr=[{"Shipment_ID": k, "LR_Number": f"L{i}"} for i, k in enumerate(["-"] * 60 + ["S1", "S1", "S2", None])],
        pod=[{"Shipment_ID": k, "Delivery_ID": f"D{i}"} for i, k in enumerate(["-"] * 60 + ["S1", None])],
        invoice=[{"Shipment_ID": k, "Invoice_ID": f"I{i}"} for i, k in enumerate(["-"] * 60 + ["S1", "S1", None])],
    )
    ids = ["Shipment_ID", "LR_Number", "Delivery_ID", "Invoice_ID"]
    found, plain = measure(docs, crowded=True), measure(docs)
    assert found.columns == plain.columns
    assert found.count() == plain.count() == 60**3 + 4 + 2
    assert found.select(ids).exceptAll(plain.select(ids)).isEmpty()
    assert found.where("Shipment_ID = '-'").select(F.spark_partition_id()).distinct().count() > 1


def test_whole_days_and_date_rules(spark):
    docs = documents(
        spark,
        lr=[
            {"Shipment_ID": "A", "Dispatch_Date": "2024-01-01 23:00:00"},
            {"Shipment_ID": "B", "Dispatch_Date": " 2024-02-27 "},
            {"Shipment_ID": "C", "Dispatch_Date": "01/02/2024"},
            {"Shipment_ID": "D", "Dispatch_Date": "2024-01-10"},
            {"Shipment_ID": "E", "Dispatch_Date": "2024-13-45"},
        ],
        pod=[
            {"Shipment_ID": "A", "Delivery_Date": "2024-01-02 01:00:00"},
            {"Shipment_ID": "B", "Delivery_Date": "2024-03-01"},
            {"Shipment_ID": "C", "Delivery_Date": "2024-03-01"},
            {"Shipment_ID": "D", "Delivery_Date": "2024-01-05"},
            {"Shipment_ID": "E", "Delivery_Date": "2024-12-31"},
        ],
    )
    got = {r["Shipment_ID"]: r["Delivery_Delay_Days"] for r in measure(docs).collect()}
    assert got == {"A": 0.0, "B": 3.0, "C": 0.0, "D": 0.0, "E": 0.0}


def test_status_and_signature_compare_exactly(spark):
    docs = documents(
        spark,
        lr=[{"Shipment_ID": "S1"}],
        pod=[{"Shipment_ID": "S1", "Status": "delivered", "Signature_Available": "no"}],
    )
    r = measure(docs).first()
    assert r["POD_Missing"] is True
    assert r["Missing_Signature"] is False




def test_exact_quantiles_match_interpolation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (100.0,)], "x double")
    q = quantiles.exact_quantiles(df, ["x"], [0.25, 0.75])
    assert q["x"]["quantiles"] == [1.75, 28.0]


def test_exact_quantiles_with_a_hot_value_and_refinement(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    values = list(rng.exponential(500.0, 3000)) + [0.0] * 1500 + list(rng.uniform(0, 1e6, 50))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = quantiles.exact_quantiles(df, ["x"], probs, bins=16, collect_limit=40)["x"]["quantiles"]
    want = np.quantile(np.array(values), probs)
    assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got, want))


def _clip_gap(spark, gaps):
    rows = [{"Shipment_ID": f"S{i}", "Freight": g} for i, g in enumerate(gaps)]
    filled = prepare(measure(documents(spark, lr=rows)))
    clipped, fences = clean.clip_outliers(filled)
    return {r["Shipment_ID"]: r["Invoice_Difference"] for r in clipped.collect()}, fences


def test_clip_raises_and_lowers_to_fences(spark):
    got, _ = _clip_gap(spark, [1.0, 2.0, 4.0, 100.0])
    assert got["S3"] == 67.375
    got, _ = _clip_gap(spark, [0.0, 100.0, 101.0, 102.0, 103.0])
    assert got["S0"] == 97.0


def test_clip_leaves_zero_iqr_alone(spark):
    got, fences = _clip_gap(spark, [0.0, 0.0, 0.0, 0.0, 900.0])
    assert got["S4"] == 900.0
    summary = clean.outlier_summary(prepare(measure(documents(spark, lr=[{"Shipment_ID": "x"}]))), fences)
    row = [r for r in summary.collect() if r["Column"] == "Invoice_Difference"][0]
    assert row["Lower_Fence"] is None and row["Outliers"] == 0


def test_negative_freight_counts_in_the_gap_then_floors(spark):
    docs = documents(
        spark,
        lr=[{"Shipment_ID": "S1", "Freight": -100.0, "Loading_Charges": 200.0, "Unloading_Charges": 200.0}],
        invoice=[{"Shipment_ID": "S1", "Total_Invoice_Amount": 500.0}],
    )
    m = measure(docs).first()
    assert (m["Expected_Amount"], m["Invoice_Difference"]) == (300.0, 200.0)
    assert prepare(measure(docs)).first()["Freight"] == 0.0


def test_clamp_keeps_nulls_and_caps(spark):
    docs = documents(spark, lr=[{"Shipment_ID": "S1", "Freight": 600000.0}], invoice=[{"Shipment_ID": "S1"}])
    r = prepare(measure(docs)).first()
    assert r["Freight"] == 600000.0 and r["Tax"] is None


def test_weight_text_rounds_like_python(spark):
    docs = documents(
        spark,
        lr=[
            {"Shipment_ID": "A", "Weight_KG": 100.0, "Charged_Weight": 102.675},
            {"Shipment_ID": "B", "Weight_KG": 100.0, "Charged_Weight": 112.0},
        ],
    )
    scored = score_shipments(documents(spark, lr=[]), materialize_stage=False)  # schema only
    assert scored.scored.count() == 0
    from shipment_audit.operators.risk import detected_issues

    texts = {
        r["Shipment_ID"]: r["i"]
        for r in measure(docs).select("Shipment_ID", detected_issues().alias("i")).collect()
    }
    assert "Weight mismatch: 2.67 kg" in texts["A"]
    assert "Weight mismatch: 12.0 kg" in texts["B"]


@pytest.mark.parametrize("score,level", [(24.999, "Low"), (25.0, "Medium"), (60.0, "High"), (120.0, "Critical")])
def test_risk_bands(spark, score, level):
    from shipment_audit.operators.risk import risk_level

    got = spark.createDataFrame([(score,)], "s double").select(risk_level(F.col("s")).alias("l")).first()["l"]
    assert got == level


def test_action_thresholds_are_strict(spark):
    from shipment_audit.operators.risk import recommended_action

    df = spark.createDataFrame(
        [(False, 0.0, 100.0, 2.0), (False, 0.0, 100.5, 2.0), (False, 0.0, 0.0, 2.5), (True, 3.0, 0.0, 0.0)],
        "POD_Missing boolean, Quantity_Difference double, Invoice_Difference double, Delivery_Delay_Days double",
    )
    got = [r["a"] for r in df.select(recommended_action().alias("a")).collect()]
    assert got == [
        "Auto approve payment",
        "Investigate invoice mismatch",
        "Review carrier performance",
        "Request POD confirmation",
    ]


def test_clean_row_has_no_issues(spark):
    docs = documents(
        spark,
        lr=[{"Shipment_ID": "S1", "Package_Count": 5.0, "Weight_KG": 10.0, "Charged_Weight": 10.0,
             "Freight": 100.0, "Loading_Charges": 0.0, "Unloading_Charges": 0.0,
             "Dispatch_Date": "2024-01-01"}],
        pod=[{"Shipment_ID": "S1", "Received_Packages": 5.0, "Status": "Delivered",
              "Signature_Available": "Yes", "Delivery_Date": "2024-01-01"}],
        invoice=[{"Shipment_ID": "S1", "Invoice_ID": "I1", "Total_Invoice_Amount": 100.0}],
    )
    scored = score_shipments(docs).scored
    r = scored.first()
    assert r["Investigation"]["Detected_Issues"] == ["No issues detected"]
    alerts = insights.alerts(scored).collect()
    assert [(a["Alert"], a["Level"], a["Count"]) for a in alerts] == [("all_clear", "success", 0)]
    from shipment_audit.operators import validate

    assert validate.validate(measure(docs)).first()["_validation_flagged"] is False


def test_histogram_of_a_constant_column(spark):
    lr = [{"Shipment_ID": s, "Dispatch_Date": "2024-01-01"} for s in "AB"]
    pod = [{"Shipment_ID": s, "Delivery_Date": "2024-01-04", "Status": "Delivered"} for s in "AB"]
    scored = _scored(spark, lr=lr, pod=pod)
    bins = insights.delay_histogram(scored).orderBy("Bin").collect()
    assert len(bins) == 8
    assert (bins[0]["Lower"], bins[-1]["Upper"]) == (2.5, 3.5)
    assert [b["Count"] for b in bins] == [0, 0, 0, 0, 2, 0, 0, 0]


def test_null_labels_group_as_text(spark):
    lr = [{"Shipment_ID": "A", "Transport_Company": None, "Origin": None, "Destination": "X"}]
    scored = _scored(spark, lr=lr)
    assert insights.carrier_risk(scored).count() == 0
    assert insights.lane_risk(scored).first()["Lane"] == "nan → X"
    assert insights.delay_trends(scored).first()["Month"] == "NaT"


def test_empty_batch_keeps_schemas(spark):
    scored = score_shipments(documents(spark)).scored
    assert scored.count() == 0
    assert insights.pod_compliance(scored).first()["POD_Compliance"] == 0.0
    assert insights.investigation_summary(scored).count() == 0
    assert insights.delay_histogram(scored).count() == 0
    profile = {r["Metric"]: r["Value"] for r in insights.invoice_difference_profile(scored).collect()}
    assert profile["count"] == 0.0 and profile["mean"] is None


def test_absent_tables_and_columns_leave_gaps_at_zero(spark, tmp_path):
    # Made-up receipts without the charged weight, and no invoices at all.
    docs = documents(spark, lr=[{"Shipment_ID": "S1", "Package_Count": 5.0, "Weight_KG": 100.0, "Freight": 900.0}], pod=[{"Shipment_ID": "S1", "Received_Packages": 3.0}])
    docs.lr.drop("Charged_Weight").write.parquet(f"{tmp_path}/lorry_receipts.parquet")
    docs.pod.write.parquet(f"{tmp_path}/delivery_proofs.parquet")
    with pytest.raises(Exception):
        read_documents(spark, str(tmp_path))
    row = measure(read_documents(spark, str(tmp_path), complete=False)).first()
    assert (row.Quantity_Difference, row.Weight_Difference, row.Invoice_Difference, row.Expected_Amount) == (2.0, 0.0, 0.0, 900.0)


def test_written_matches_split_a_frequent_key(spark):
    # Made-up shipment with very many receipts.
    lr = [{"Shipment_ID": "S1" if i % 10 else f"T{i}", "LR_Number": f"LR-{i}", "Material": f"{i:>200}"} for i in range(4000)]
    docs = documents(spark, lr=lr, pod=[{"Shipment_ID": "S1", "Delivery_ID": "D1"}], invoice=[{"Shipment_ID": "S1", "Invoice_ID": "I1"}])
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        matched = materialize(match_documents(docs.lr.repartition(8), docs.pod, docs.invoice), "test-frequent-key")
        found = matched.where("Shipment_ID = 'S1' and Invoice_ID = 'I1'").groupBy(F.input_file_name()).count().collect()
    finally:
        for name in small:
            spark.conf.unset(name)
    assert len(found) > 1 and sum(r["count"] for r in found) == 3600
