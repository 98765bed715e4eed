"""Monthly and lane profiles against hand-computed rows, and the width of the scoring stage."""

from helpers import documents
from shipment_audit.operators import insights
from shipment_audit.plans.scoring import measure, score_shipments


def test_lane_quartiles_interpolate(spark):
    days = [1, 2, 4, 100]
    docs = documents(
        spark,
        lr=[{"Shipment_ID": f"S{d}", "Origin": "Pune", "Destination": "Agra", "Dispatch_Date": "2024-01-01"} for d in days]
        + [{"Shipment_ID": "S0", "Origin": "Pune", "Destination": "Agra"}],
        pod=[{"Shipment_ID": f"S{d}", "Delivery_Date": f"2024-0{1 if d < 31 else 4}-{1 + d if d < 31 else 10:02d}"} for d in [*days, 0]],
    )
    row = insights.lane_delay_profile(measure(docs)).first()
    assert (row.Deliveries, row.Q25, row.Median, row.Q75, row.Over_Two_Days) == (4, 1.75, 3.0, 28.0, 2)


def test_month_before_skips_gaps_and_undated_rows(spark):
    rows = [("A", "2024-01-05", 10.0), ("A", "2024-03-05", 30.0), ("A", None, 50.0), ("B", "2024-03-01", 5.0)]
    scored = spark.createDataFrame([(*r, 1.0) for r in rows], "Transport_Company string, day string, Risk_Score double, Invoice_Difference double")
    scored = scored.selectExpr("*", "cast(day as timestamp_ntz) as Dispatch_Date")
    found = {(r.Transport_Company, r.Month): r.Previous_Mean_Risk_Score for r in insights.carrier_monthly_risk(scored).collect()}
    assert found == {("A", "2024-01"): None, ("A", "2024-03"): 10.0, ("A", "NaT"): None, ("B", "2024-03"): None}


def test_scoring_stage_writes_only_named_columns(spark):
    docs = documents(spark, lr=[{"Shipment_ID": "S1", "Transport_Company": "A", "Material": "Steel"}])
    batch = score_shipments(docs, columns=["Transport_Company"])
    assert "Transport_Company" in batch.filled.columns
    assert not {"Material", "Receiver_Name", "Origin"} & set(batch.filled.columns)
    assert insights.carrier_risk(batch.scored).first().Shipment_Count == 1


def test_exposure_matrix_never_shuffles_the_product(spark):
    rows = [("A", "X", "Y", 5.0), ("A", "X", "Y", 2.0), ("B", None, "Y", 3.0), (None, "X", "Z", 9.0)]
    scored = spark.createDataFrame(rows, "Transport_Company string, Origin string, Destination string, Invoice_Difference double")
    matrix = insights.exposure_matrix(scored)
    assert sorted(tuple(r) for r in matrix.collect()) == [("A", "X → Y", 7.0), ("A", "nan → Y", 0.0), ("B", "X → Y", 0.0), ("B", "nan → Y", 3.0)]
    plan = matrix._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Join Cross" in plan
