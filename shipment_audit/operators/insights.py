"""Aggregations over the scored table: profiles, exposure, KPIs and findings.

Every profile is a plain `groupBy().agg()` (partial aggregation, so hot
carriers or lanes collapse map-side before the shuffle).  Whole-batch
figures are one-row aggregates; where a per-row expression needs one, it is
referenced as a scalar subquery rather than a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipment_audit.functions import lane, rounded_like_python, thousands
from shipment_audit.operators.quantiles import exact_quantiles
from shipment_audit.settings import DEFAULT_SETTINGS, InsightRules

CARRIER = "Transport_Company"
DRIVER = "Driver_Name"


def _carriers(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col(CARRIER).isNotNull())


def carrier_risk(scored: DataFrame) -> DataFrame:
    """Per carrier (the receipt's Transport_Company): rows, mean and max score."""
    return _carriers(scored).groupBy(CARRIER).agg(
        F.count("Shipment_ID").alias("Shipment_Count"),
        F.avg("Risk_Score").alias("Mean_Risk_Score"),
        F.max("Risk_Score").alias("Max_Risk_Score"),
    )


def driver_risk(scored: DataFrame) -> DataFrame:
    """Per driver name across carriers: rows, mean and max score."""
    return scored.filter(F.col(DRIVER).isNotNull()).groupBy(DRIVER).agg(
        F.count("Shipment_ID").alias("Shipment_Count"),
        F.avg("Risk_Score").alias("Mean_Risk_Score"),
        F.max("Risk_Score").alias("Max_Risk_Score"),
    )


def lane_risk(scored: DataFrame) -> DataFrame:
    """Per directed lane: rows, mean score and total invoice gap."""
    return scored.groupBy(lane().alias("Lane")).agg(
        F.count("Shipment_ID").alias("Shipment_Count"),
        F.avg("Risk_Score").alias("Mean_Risk_Score"),
        F.sum("Invoice_Difference").alias("Total_Invoice_Diff"),
    )


def exposure_by_carrier_lane(scored: DataFrame) -> DataFrame:
    """Sum of invoice gaps per carrier and lane that occur together."""
    return _carriers(scored).groupBy(CARRIER, lane().alias("Lane")).agg(
        F.sum("Invoice_Difference").alias("Invoice_Difference")
    )


def suspicious_carriers(scored: DataFrame, rules: InsightRules = DEFAULT_SETTINGS.insights) -> DataFrame:
    """Carriers with a high mismatch rate, repeated missing PODs or long mean delay."""
    prof = _carriers(scored).groupBy(CARRIER).agg(
        F.count("Shipment_ID").alias("Shipments"),
        F.count_if(F.col("Invoice_Difference") > rules.mismatch_over).alias("Mismatch_Count"),
        F.count_if(F.col("POD_Missing")).alias("Missing_POD_Count"),
        F.avg("Delivery_Delay_Days").alias("Mean_Delay"),
        F.avg("Risk_Score").alias("Mean_Risk"),
    )
    prof = prof.withColumn(
        "Mismatch_Rate",
        F.col("Mismatch_Count") / F.greatest(F.col("Shipments"), F.lit(1)),
    )
    return prof.filter(
        (F.col("Mismatch_Rate") > rules.suspicious_mismatch_rate)
        | (F.col("Missing_POD_Count") >= rules.suspicious_missing_pod)
        | (F.col("Mean_Delay") > rules.suspicious_mean_delay)
    )


def delay_trends(scored: DataFrame) -> DataFrame:
    """Mean, max and row count of the cleaned delay per dispatch month ('NaT' if unknown)."""
    month = F.coalesce(F.date_format("Dispatch_Date", "yyyy-MM"), F.lit("NaT"))
    return scored.groupBy(month.alias("Month")).agg(
        F.avg("Delivery_Delay_Days").alias("mean"),
        F.max("Delivery_Delay_Days").alias("max"),
        F.count(F.lit(1)).alias("count"),
    )


def carrier_monthly_risk(scored: DataFrame) -> DataFrame:
    """Risk and exposure per carrier and dispatch month, next to the carrier's month before.

    The month before is the latest earlier one with rows.  Rows without a
    dispatch date form the month 'NaT', which has none before it.
    """
    month = F.coalesce(F.date_format("Dispatch_Date", "yyyy-MM"), F.lit("NaT"))
    months = _carriers(scored).groupBy(CARRIER, month.alias("Month")).agg(
        F.count(F.lit(1)).alias("Shipments"),
        F.avg("Risk_Score").alias("Mean_Risk_Score"),
        F.sum("Invoice_Difference").alias("Exposure"),
    )
    # 'NaT' sorts after every year, so no month sees it as the one before.
    before = F.lag("Mean_Risk_Score").over(Window.partitionBy(CARRIER).orderBy("Month"))
    return months.withColumn("Previous_Mean_Risk_Score", F.when(F.col("Month") != "NaT", before))


def lane_delay_profile(measured: DataFrame) -> DataFrame:
    """Exact quartiles of transit days per lane, over uncleaned rows with both dates known.

    Days are whole numbers, so a lane's exact quartiles need one count for each
    different number of days, however many deliveries it has.
    """
    days = F.col("Delivery_Delay_Days")
    quarter = F.percentile(days, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    known = measured.filter(F.col("Dispatch_Time").isNotNull() & F.col("Delivery_Time").isNotNull())
    lanes = known.groupBy(lane().alias("Lane")).agg(
        F.count(F.lit(1)).alias("Deliveries"), quarter.alias("q"), F.count_if(days > 2).alias("Over_Two_Days")
    )
    return lanes.select("Lane", "Deliveries", F.col("q")[0].alias("Q25"), F.col("q")[1].alias("Median"), F.col("q")[2].alias("Q75"), "Over_Two_Days")


def _compliance(delivered: F.Column, rows: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(delivered * 100.0, rows), F.lit(0.0))


def _delivered() -> F.Column:
    return F.count_if(F.col("Status") == "Delivered")


def pod_compliance(scored: DataFrame) -> DataFrame:
    """Percent of rows whose Status is exactly 'Delivered'; 0 for an empty batch."""
    return scored.agg(_compliance(_delivered(), F.count(F.lit(1))).alias("POD_Compliance"))


def investigation_summary(scored: DataFrame, rules: InsightRules = DEFAULT_SETTINGS.insights) -> DataFrame:
    """Up to five headline findings, each behind its threshold, numbered by Position."""
    a = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Risk_Level") == "Critical").alias("critical"),
        F.count_if(F.col("Risk_Level") == "High").alias("high"),
        F.coalesce(F.sum("Invoice_Difference"), F.lit(0.0)).alias("exposure"),
        F.avg("Delivery_Delay_Days").alias("mean_delay"),
        _compliance(_delivered(), F.count(F.lit(1))).alias("pod_rate"),
    )
    some = F.col("n") > 0

    def finding(cond, kind, count, message):
        return F.when(
            some & cond,
            F.struct(
                F.lit(kind).alias("type"),
                count.cast("double").alias("count"),
                message.alias("message"),
            ),
        )

    exposure_int = F.col("exposure").cast("long")
    pod_1 = F.format_number(F.col("pod_rate"), 1)
    findings = F.array_compact(
        F.array(
            finding(
                F.col("critical") > 0,
                "Critical Risk",
                F.col("critical"),
                F.concat(F.col("critical").cast("string"), F.lit(" shipments in Critical risk")),
            ),
            finding(
                F.col("high") > 0,
                "High Risk",
                F.col("high"),
                F.concat(F.col("high").cast("string"), F.lit(" shipments in High risk")),
            ),
            finding(
                F.col("exposure") > rules.exposure_alert,
                "Financial",
                exposure_int,
                F.concat(F.lit("Total financial exposure ₹"), thousands(exposure_int)),
            ),
            finding(
                F.col("mean_delay") > rules.mean_delay_alert,
                "Operational",
                F.lit(0),
                F.lit("Delivery delays exceed service levels"),
            ),
            finding(
                F.col("pod_rate") < rules.compliance_alert,
                "Compliance",
                rounded_like_python(F.col("pod_rate"), 1),
                F.concat(F.lit("POD compliance at "), F.regexp_replace(pod_1, ",", ""), F.lit("%")),
            ),
        )
    )
    return a.select(F.posexplode(findings).alias("pos", "f")).select(
        (F.col("pos") + 1).cast("int").alias("Position"),
        F.col("f.type").alias("type"),
        F.col("f.count").alias("count"),
        F.col("f.message").alias("message"),
    )


def executive_kpis(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("Total_Shipments"),
        F.count_if(F.col("Risk_Level") == "High").alias("High_Count"),
        F.count_if(F.col("Risk_Level") == "Critical").alias("Critical_Count"),
        F.coalesce(F.sum("Invoice_Difference"), F.lit(0.0)).alias("Financial_Exposure"),
        _compliance(_delivered(), F.count(F.lit(1))).alias("POD_Compliance"),
    )


def overview_kpis(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("Total_Shipments"),
        F.count_if(F.col("Risk_Level").isin("High", "Critical")).alias("High_Risk_Count"),
        F.count_if(F.col("Risk_Level") == "Medium").alias("Medium_Count"),
        F.count_if(F.col("Risk_Level") == "Low").alias("Low_Count"),
        F.coalesce(F.sum("Invoice_Difference"), F.lit(0.0)).alias("Financial_Exposure"),
        F.avg("Delivery_Delay_Days").alias("Mean_Delay"),
    )


def report_kpis(scored: DataFrame, flags: DataFrame) -> DataFrame:
    """Report headline figures; percentages are of all rows (0 for an empty batch)."""
    fraud_cases = flags.agg(F.count(F.lit(1)).cast("double")).scalar()
    a = scored.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        (
            F.count_if(F.col("Invoice_Difference") != 0) + F.count_if(F.col("Quantity_Difference") != 0)
        ).cast("double").alias("disc"),
        F.count_if(F.col("Risk_Level").isin("High", "Critical")).cast("double").alias("high"),
        F.count_if(F.col("Delivery_Delay_Days") > 0).cast("double").alias("delayed"),
        F.coalesce(F.sum(F.abs(F.col("Invoice_Difference"))), F.lit(0.0)).alias("exposure"),
    )

    def pct(c):
        return F.when(F.col("n") > 0, F.col(c) * 100.0 / F.col("n")).otherwise(F.lit(0.0))

    return (
        a.withColumn("disc", F.least(F.col("disc"), F.col("n")))
        .withColumn("fraud", fraud_cases)
        .select(
            F.col("n").alias("total_shipments"),
            F.col("disc").alias("discrepancies"),
            pct("disc").alias("discrepancies_pct"),
            F.col("high").alias("high_risk"),
            pct("high").alias("high_risk_pct"),
            F.col("delayed").alias("delayed"),
            pct("delayed").alias("delayed_pct"),
            F.col("fraud").alias("fraud_cases"),
            pct("fraud").alias("fraud_pct"),
            F.col("exposure").alias("financial_exposure"),
        )
    )


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Rows and share per risk level present (at most four groups)."""
    counts = scored.groupBy("Risk_Level").agg(F.count(F.lit(1)).alias("Count"))
    total = F.sum("Count").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("Share", F.col("Count") / total)


def exposure_by_risk_level(scored: DataFrame) -> DataFrame:
    return scored.groupBy("Risk_Level").agg(F.sum("Invoice_Difference").alias("Invoice_Difference"))


CHARGE_TYPES = ["Freight_Charge", "Fuel_Surcharge", "Tax"]


def charge_composition(scored: DataFrame) -> DataFrame:
    """Total billed freight, fuel surcharge and tax; an all-null column gives 0."""
    sums = scored.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in CHARGE_TYPES])
    return sums.unpivot([], CHARGE_TYPES, "Charge_Type", "Amount")


def exposure_matrix(scored: DataFrame) -> DataFrame:
    """Carrier x lane exposure in long form, gaps as 0.

    The result has |carriers| x |lanes| rows by definition.  Each lane keeps
    its own cells, at most one for each carrier, while it meets all carriers,
    so the product is never shuffled.  For very wide
    batches `exposure_by_carrier_lane` is the sparse form of the same numbers.
    """
    carriers = _carriers(scored).select(CARRIER).distinct()
    own = F.map_from_entries(F.collect_list(F.struct(CARRIER, "Invoice_Difference"))).alias("_own")
    lanes = exposure_by_carrier_lane(scored).groupBy("Lane").agg(own)
    exposure = F.coalesce(F.try_element_at("_own", F.col(CARRIER)), F.lit(0.0))
    return lanes.crossJoin(F.broadcast(carriers)).select(CARRIER, "Lane", exposure.alias("Exposure"))


def _top_labels(cells: DataFrame, key: str, k: int) -> DataFrame:
    totals = cells.groupBy(key).agg(F.sum("Invoice_Difference").alias("_t"))
    return totals.orderBy(F.abs(F.col("_t")).desc(), F.col(key).asc()).limit(k).select(key)


def top_exposure_matrix(cells: DataFrame, carriers_k: int = 8, lanes_k: int = 10) -> DataFrame:
    """The exposure matrix of the largest carriers and lanes (each ranked by |total|).

    At most `carriers_k` x `lanes_k` rows; carriers or lanes left without a
    cell inside the top set vanish.
    """
    top_c = _top_labels(cells, CARRIER, carriers_k)
    top_l = _top_labels(cells, "Lane", lanes_k)
    kept = cells.join(F.broadcast(top_c), CARRIER, "left_semi").join(F.broadcast(top_l), "Lane", "left_semi")
    grid = kept.select(CARRIER).distinct().crossJoin(kept.select("Lane").distinct())
    return grid.join(kept, [CARRIER, "Lane"], "left").select(
        CARRIER, "Lane", F.coalesce(F.col("Invoice_Difference"), F.lit(0.0)).alias("Exposure")
    )


def carrier_leaderboard(scored: DataFrame, k: int = 20) -> DataFrame:
    prof = _carriers(scored).groupBy(CARRIER).agg(
        F.count("Shipment_ID").alias("Shipment_Count"),
        F.avg("Risk_Score").alias("Mean_Risk_Score"),
        F.max("Risk_Score").alias("Max_Risk_Score"),
        F.avg("Delivery_Delay_Days").alias("Mean_Delay"),
    )
    return prof.orderBy(F.col("Mean_Risk_Score").desc(), F.col(CARRIER).asc()).limit(k)


def route_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy(lane().alias("Route")).agg(
        F.count("Shipment_ID").alias("Shipments"),
        F.avg("Delivery_Delay_Days").alias("Avg_Delay"),
        F.avg("Risk_Score").alias("Avg_Risk"),
        F.sum("Invoice_Difference").alias("Total_Exposure"),
    )


def cost_leakage(scored: DataFrame, rules: InsightRules = DEFAULT_SETTINGS.insights) -> DataFrame:
    a = scored.agg(
        F.coalesce(F.sum("Invoice_Difference"), F.lit(0.0)).alias("Invoice_Leak"),
        (F.coalesce(F.sum("Weight_Difference"), F.lit(0.0)) * rules.weight_leak_per_kg).alias("Weight_Leak"),
        (F.coalesce(F.sum("Quantity_Difference"), F.lit(0.0)) * rules.package_leak_each).alias("Package_Leak"),
    )
    return a.withColumn("Recoverable", F.col("Invoice_Leak") + F.col("Weight_Leak") + F.col("Package_Leak"))


def alerts(scored: DataFrame, rules: InsightRules = DEFAULT_SETTINGS.insights) -> DataFrame:
    """Operational alerts with counts, or one all-clear row."""
    a = scored.agg(
        F.count_if(F.col("POD_Missing")).alias("missing_pod"),
        F.count_if(F.col("Delivery_Delay_Days") > rules.long_delay).alias("long_delay"),
        F.count_if(F.col("Invoice_Difference") > rules.mismatch_over).alias("invoice_mismatch"),
        F.count_if(F.col("Quantity_Difference") > 0).alias("package_mismatch"),
    )
    specs = [
        ("missing_pod", "error", " shipments have no confirmed proof of delivery"),
        ("long_delay", "warning", f" shipments took more than {rules.long_delay:g} days in transit"),
        ("invoice_mismatch", "warning", f" shipments were invoiced more than {rules.mismatch_over:g} off the receipt"),
        ("package_mismatch", "warning", " shipments arrived with a different package count"),
    ]
    items = [
        F.when(
            F.col(name) > 0,
            F.struct(
                F.lit(name).alias("Alert"),
                F.lit(level).alias("Level"),
                F.col(name).cast("long").alias("Count"),
                F.concat(F.col(name).cast("string"), F.lit(text)).alias("Message"),
            ),
        )
        for name, level, text in specs
    ]
    none = sum((F.col(name) for name, _, _ in specs), F.lit(0)) == 0
    items.append(
        F.when(
            none,
            F.struct(
                F.lit("all_clear").alias("Alert"),
                F.lit("success").alias("Level"),
                F.lit(0).cast("long").alias("Count"),
                F.lit("No open alerts: every shipment is delivered, on time and billed as dispatched").alias("Message"),
            ),
        )
    )
    return a.select(F.inline(F.array_compact(F.array(*items))))


def delay_histogram(scored: DataFrame, max_bins: int = 20, min_bins: int = 8) -> DataFrame:
    """Equal-width histogram of the cleaned delay over all rows, empty bins included.

    Bins = min(max_bins, max(min_bins, floor(sqrt(n)))) over [min, max]
    (widened by 0.5 each way when constant); the last bin is closed.
    """
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("Delivery_Delay_Days").alias("lo"),
        F.max("Delivery_Delay_Days").alias("hi"),
    ).select(
        "n",
        F.least(F.lit(max_bins), F.greatest(F.lit(min_bins), F.floor(F.sqrt(F.col("n"))).cast("int"))).alias("b"),
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.col("b"))
    s = stats.select(F.struct("lo", "w", "b").alias("s")).scalar()
    lo, w, b = s.getField("lo"), s.getField("w"), s.getField("b")
    binned = scored.select(
        F.least(b, (F.floor((F.col("Delivery_Delay_Days") - lo) / w) + 1).cast("int")).alias("Bin")
    ).groupBy("Bin").agg(F.count(F.lit(1)).alias("Count"))
    bins = stats.filter(F.col("n") > 0).select(
        F.explode(F.sequence(F.lit(1), F.col("b"))).alias("Bin"), "lo", "w"
    )
    return bins.join(binned, "Bin", "left").select(
        F.col("Bin").cast("int").alias("Bin"),
        (F.col("lo") + (F.col("Bin") - 1) * F.col("w")).alias("Lower"),
        (F.col("lo") + F.col("Bin") * F.col("w")).alias("Upper"),
        F.coalesce(F.col("Count"), F.lit(0)).cast("long").alias("Count"),
    )


PROFILE_METRICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def _profile(moments: DataFrame, quartiles: list) -> DataFrame:
    values = [
        F.col("count").cast("double"),
        F.col("mean"),
        F.col("std"),
        F.col("min"),
        quartiles[0],
        quartiles[1],
        quartiles[2],
        F.col("max"),
    ]
    rows = [
        F.struct(F.lit(m).alias("Metric"), v.cast("double").alias("Value"))
        for m, v in zip(PROFILE_METRICS, values)
    ]
    return moments.select(F.inline(F.array(*rows)))


def _moments(x: F.Column):
    return [
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ]


def invoice_difference_profile(scored: DataFrame, money_max: float = DEFAULT_SETTINGS.bounds.money) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of |Invoice_Difference|."""
    x = F.abs(F.col("Invoice_Difference"))
    absolute = scored.select(x.alias("x"))
    q = exact_quantiles(absolute, ["x"], [0.25, 0.5, 0.75], domains={"x": (0.0, money_max)})
    quartiles = [F.lit(v).cast("double") for v in q["x"]["quantiles"]]
    return _profile(absolute.agg(*_moments(F.col("x"))), quartiles)


def approx_invoice_difference_profile(scored: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """As `invoice_difference_profile`, with quartiles from one-pass sketches."""
    x = F.abs(F.col("Invoice_Difference"))
    accuracy = max(100, int(round(1.0 / rank_error)) * 10)
    agg = scored.agg(
        *_moments(x),
        F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("q"),
    )
    return _profile(agg, [F.col("q")[0], F.col("q")[1], F.col("q")[2]])


def fraud_severity_counts(flags: DataFrame) -> DataFrame:
    return flags.groupBy("Severity").agg(F.count(F.lit(1)).alias("Count"))


def fraud_reason_counts(flags: DataFrame, k: int = 8) -> DataFrame:
    counts = flags.groupBy("Reason").agg(F.count(F.lit(1)).alias("Count"))
    return counts.orderBy(F.col("Count").desc(), F.col("Reason").asc()).limit(k)


def executive_summary(kpis: DataFrame, findings: DataFrame) -> DataFrame:
    """One-row summary: size, discrepancy and fraud shares, and the first finding."""
    top = findings.filter(F.col("Position") == 1).agg(F.max("message")).scalar()
    out = kpis.select(
        F.col("total_shipments").cast("long").alias("Total_Shipments"),
        rounded_like_python(F.col("discrepancies_pct"), 1).alias("Discrepancy_Pct"),
        rounded_like_python(F.col("fraud_pct"), 1).alias("Fraud_Pct"),
        top.alias("Top_Insight"),
    )
    sentence = F.concat(
        F.lit("Reviewed "),
        F.col("Total_Shipments").cast("string"),
        F.lit(" shipments: "),
        F.col("Discrepancy_Pct").cast("string"),
        F.lit("% show discrepancies and "),
        F.col("Fraud_Pct").cast("string"),
        F.lit("% are flagged for fraud"),
        F.when(F.col("Top_Insight").isNotNull(), F.concat(F.lit(". Top finding: "), F.col("Top_Insight"))).otherwise(F.lit("")),
        F.lit("."),
    )
    return out.withColumn("Summary", sentence)
