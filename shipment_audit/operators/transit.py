"""Forecasts of transit days at dispatch, learned from earlier deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipment_audit import schemas
from shipment_audit.functions import parse_document_time, whole_days_between
from shipment_audit.sources.documents import Documents

CARRIER = "Transport_Company"


def _month(arrival: str) -> Column:
    """Months since year 0."""
    return F.year(arrival) * 12 + F.month(arrival) - 1


def confirmed_deliveries(docs: Documents) -> DataFrame:
    """Transit days of every receipt with a confirmed delivery and two valid dates.

    `known` is the month in which the later of both documents arrived.
    """
    proofs = docs.pod.where(F.col("Status") == "Delivered").select(
        schemas.KEY, parse_document_time("Delivery_Date").alias("delivered"), _month("received_at").alias("confirmed")
    )
    receipts = docs.lr.select(schemas.KEY, "LR_Number", "received_at", CARRIER, parse_document_time("Dispatch_Date").alias("dispatched"))
    both = receipts.where("dispatched is not null").join(proofs.where("delivered is not null"), schemas.KEY)
    known = F.greatest(_month("received_at"), "confirmed").alias("known")
    return both.select(schemas.KEY, "LR_Number", "received_at", CARRIER, known, whole_days_between("dispatched", "delivered").alias("Days"))


def _typical_days(counts: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Median of the days counted for each key, and the fewest days that `share` of them stay within."""
    series = Window.partitionBy(*keys)
    sums = counts.groupBy(*keys, "Days").agg(F.sum("n").alias("n"))
    sums = sums.withColumns({"upto": F.sum("n").over(series.orderBy("Days")), "all": F.sum("n").over(series)})
    within = [F.min(F.when(F.col("upto") >= F.col("all") * part, F.col("Days"))) for part in (0.5, share)]
    return sums.groupBy(*keys).agg(F.struct(within[0].alias("expected"), within[1].alias("latest")).alias("days"), F.max("all").alias("deliveries"))


def forecast_transit_days(docs: Documents, share: float = 0.88, min_deliveries: int = 10) -> DataFrame:
    """Expected transit days of every receipt, and the days after which it counts as late.

    A receipt's forecast comes from the deliveries of its carrier that were
    known before the month in which it arrived, so later documents never change
    it.  Carriers with fewer than `min_deliveries` of them, and receipts without
    a carrier, take the deliveries of all carriers; before the first known
    delivery both forecasts are null.  `share` of the deliveries took no longer
    than `Latest_Days`.  Repeated receipts are kept.  `docs` must hold `received_at`.

    Deliveries are counted by carrier, month and days before anything is laid
    out month by month, so what is sorted grows with carriers, not with shipments.
    """
    receipts = docs.lr.select(schemas.KEY, "LR_Number", "received_at", CARRIER, _month("received_at").alias("month"))
    last = receipts.agg(F.max("month")).first()[0] or 0
    counts = confirmed_deliveries(docs).groupBy(CARRIER, "known", "Days").agg(F.count("*").alias("n"))
    months = counts.where(F.col("known") < last).withColumn("month", F.explode(F.sequence(F.col("known") + 1, F.lit(last))))
    own = _typical_days(months.where(F.col(CARRIER).isNotNull()), [CARRIER, "month"], share).where(F.col("deliveries") >= min_deliveries)
    overall = _typical_days(months, ["month"], share).select("month", F.col("days").alias("overall"))
    known = receipts.join(own, [CARRIER, "month"], "left").join(F.broadcast(overall), "month", "left")  # one row for each month
    days = F.coalesce("days", "overall")
    return known.select(schemas.KEY, "LR_Number", "received_at", days["expected"].alias("Expected_Days"), days["latest"].alias("Latest_Days"))
