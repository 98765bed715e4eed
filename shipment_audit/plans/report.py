"""The intelligence report as data: seven sections of tables, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit.functions import rounded_like_python
from shipment_audit.operators import fraud, insights, views
from shipment_audit.plans.storage import publish_tables

_REASON_ORDER = {reason: rank for rank, reason, _ in fraud.FRAUD_REASONS}


def _round2(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: rounded_like_python(F.col(c), 2) for c in columns})


def report_sections(scored: DataFrame, flags: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """(section, table name, DataFrame) for every table of the report, in report order."""
    kpis = insights.report_kpis(scored, flags)
    findings = insights.investigation_summary(scored)
    carriers = insights.carrier_risk(scored)
    lanes = insights.lane_risk(scored)
    cells = insights.exposure_by_carrier_lane(scored)
    rule_rank = F.coalesce(
        *[F.when(F.col("Reason") == reason, F.lit(rank)) for reason, rank in _REASON_ORDER.items()]
    )
    return [
        ("summary", "report_kpis", kpis),
        ("summary", "executive_summary", insights.executive_summary(kpis, findings)),
        ("shipments", "delay_trends", insights.delay_trends(scored).orderBy("Month").limit(15)),
        ("shipments", "delay_histogram", insights.delay_histogram(scored)),
        (
            "carriers",
            "carrier_risk",
            _round2(
                views.top_k(carriers, "Mean_Risk_Score", "Transport_Company", 15),
                ["Mean_Risk_Score", "Max_Risk_Score"],
            ),
        ),
        ("carriers", "riskiest_carriers", views.riskiest_carriers(carriers)),
        (
            "lanes",
            "lane_risk",
            _round2(views.top_k(lanes, "Mean_Risk_Score", "Lane", 15), ["Mean_Risk_Score", "Total_Invoice_Diff"]),
        ),
        ("lanes", "riskiest_routes", views.riskiest_routes(insights.route_summary(scored))),
        ("finance", "top_exposure_matrix", insights.top_exposure_matrix(cells)),
        ("finance", "invoice_difference_profile", insights.invoice_difference_profile(scored)),
        ("finance", "exposure_by_carrier_lane", _round2(views.exposure_preview(cells, 15), ["Invoice_Difference"])),
        ("fraud", "fraud_severity_counts", insights.fraud_severity_counts(flags)),
        ("fraud", "fraud_reason_counts", insights.fraud_reason_counts(flags)),
        ("fraud", "fraud_flags", flags.orderBy(rule_rank, F.col("Shipment_ID").asc_nulls_last()).limit(20)),
        ("insights", "investigation_summary", findings),
    ]


def publish_report(scored: DataFrame, flags: DataFrame, out_dir: str) -> tuple[str, DataFrame]:
    """Write every report table into one new version folder and list them.

    Returns the published folder and a DataFrame of (Section, Table_Name,
    Rows), the row counts read back from the published tables.
    """
    sections = report_sections(scored, flags)
    folder = publish_tables({f"{section}/{name}": df for section, name, df in sections}, out_dir)
    spark = scored.sparkSession
    written = None
    for section, name, _ in sections:
        counted = spark.read.parquet(f"{folder}/{section}/{name}").agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit(section).alias("Section"), F.lit(name).alias("Table_Name"), "Rows"
        )
        written = counted if written is None else written.unionByName(counted)
    return folder, written
