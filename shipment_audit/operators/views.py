"""Row views, rankings and top-k tables over scored rows and profiles.

Top-k tables use `orderBy(...).limit(k)`, which Spark plans as a per-task
top-k followed by one small merge (TakeOrderedAndProject), never a full sort.
Ties are broken by the group key so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit.functions import rounded_like_python
from shipment_audit.schemas import ROW_IDS

CARRIER = "Transport_Company"


def _row_order():
    return [F.col(c).asc_nulls_last() for c in ROW_IDS]


def risk_table(scored: DataFrame, level: str | None = None) -> DataFrame:
    """Scored rows ranked by risk, optionally for one risk level."""
    rows = scored if level is None else scored.filter(F.col("Risk_Level") == level)
    return rows.orderBy(F.col("Risk_Score").desc(), *_row_order()).select(
        "Shipment_ID",
        "Origin",
        "Destination",
        CARRIER,
        "Driver_Name",
        "Package_Count",
        "Received_Packages",
        "Total_Invoice_Amount",
        "Risk_Level",
        "Recommended_Action",
        "Risk_Score",
    )


def shipment_ids(scored: DataFrame) -> DataFrame:
    return scored.select("Shipment_ID").distinct()


def shipment_detail(scored: DataFrame, shipment_id) -> DataFrame:
    """Detail card of one shipment: its first row in identifier order.

    `shipment_id` is a text value or a Column (for example a scalar subquery).
    """
    target = F.lit(shipment_id) if isinstance(shipment_id, str) else shipment_id
    first = scored.filter(F.col("Shipment_ID") == target).orderBy(*_row_order()).limit(1)
    return first.select(
        "Shipment_ID",
        "Origin",
        "Destination",
        "Material",
        CARRIER,
        "Driver_Name",
        "Vehicle_Number",
        "Risk_Level",
        rounded_like_python(F.col("Risk_Score"), 2).alias("Risk_Score"),
        "Delivery_Delay_Days",
        F.col("Investigation.Detected_Issues").alias("Detected_Issues"),
        F.col("Investigation.Operational_Impact").alias("Operational_Impact"),
        F.col("Investigation.Financial_Risk").alias("Financial_Risk"),
        F.col("Investigation.Suggested_Action").alias("Suggested_Action"),
    )


def missing_proof(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("Missing_Signature") | F.col("POD_Missing")).select(
        *ROW_IDS,
        CARRIER,
        "Status",
        "Signature_Available",
        "Missing_Signature",
        "POD_Missing",
    )


def delivery_points(scored: DataFrame) -> DataFrame:
    return scored.filter(
        F.col("Latitude").isNotNull()
        & F.col("Longitude").isNotNull()
        & ~F.isnan("Latitude")
        & ~F.isnan("Longitude")
    ).select("Shipment_ID", "Latitude", "Longitude", "Risk_Level")


def shipment_timeline(scored: DataFrame, long_delay: float = 2.0) -> DataFrame:
    return scored.filter(F.col("Dispatch_Date").isNotNull() & F.col("Delivery_Date").isNotNull()).select(
        *ROW_IDS,
        "Dispatch_Date",
        "Delivery_Date",
        "Delivery_Delay_Days",
        (F.col("Delivery_Delay_Days") > long_delay).alias("Delayed"),
    )


def investigation_queue(scored: DataFrame, k: int = 20) -> DataFrame:
    return (
        scored.filter(F.col("Risk_Level").isin("High", "Critical"))
        .orderBy(*_row_order())
        .limit(k)
        .select(*ROW_IDS, "Risk_Level", "Risk_Score", "Recommended_Action")
    )


def top_k(df: DataFrame, measure: str, key: str, k: int, descending: bool = True) -> DataFrame:
    """The k rows with the largest (or smallest) `measure`, ties by `key` ascending."""
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.orderBy(order, F.col(key).asc()).limit(k)


def riskiest_carriers(carrier_profile: DataFrame, k: int = 10) -> DataFrame:
    return top_k(carrier_profile, "Mean_Risk_Score", CARRIER, k)


def best_carriers(carrier_profile: DataFrame, k: int = 10) -> DataFrame:
    return top_k(carrier_profile, "Mean_Risk_Score", CARRIER, k, descending=False)


def slowest_routes(routes: DataFrame, k: int = 10) -> DataFrame:
    return top_k(routes, "Avg_Delay", "Route", k)


def riskiest_routes(routes: DataFrame, k: int = 10) -> DataFrame:
    return top_k(routes, "Avg_Risk", "Route", k)


def busiest_routes(routes: DataFrame, k: int = 10) -> DataFrame:
    return top_k(routes, "Shipments", "Route", k)


def riskiest_drivers(driver_profile: DataFrame, k: int = 15) -> DataFrame:
    return top_k(driver_profile, "Mean_Risk_Score", "Driver_Name", k)


def most_mismatched_carriers(scored: DataFrame, k: int = 10, over: float = 100.0) -> DataFrame:
    counts = (
        scored.filter(F.col(CARRIER).isNotNull() & (F.col("Invoice_Difference") > over))
        .groupBy(CARRIER)
        .agg(F.count(F.lit(1)).alias("Mismatch_Count"))
    )
    return top_k(counts, "Mismatch_Count", CARRIER, k)


def slowest_carriers(scored: DataFrame, k: int = 10) -> DataFrame:
    means = (
        scored.filter(F.col(CARRIER).isNotNull())
        .groupBy(CARRIER)
        .agg(F.avg("Delivery_Delay_Days").alias("Mean_Delay"))
    )
    return top_k(means, "Mean_Delay", CARRIER, k)


def exposure_preview(cells: DataFrame, k: int = 20) -> DataFrame:
    """First k carrier-lane cells in key order (not the largest)."""
    return cells.orderBy(F.col(CARRIER).asc(), F.col("Lane").asc()).limit(k)
