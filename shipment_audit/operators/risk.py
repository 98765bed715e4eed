"""Risk score, level, recommended action and structured investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit.functions import python_round_text, truncated_integer_text
from shipment_audit.settings import DEFAULT_SETTINGS, RiskWeights


def _num(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def _flag(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(False))


def risk_score(w: RiskWeights = DEFAULT_SETTINGS.risk) -> F.Column:
    """Weighted sum of the cleaned gaps and proof flags; not normalised.

    Terms are added left to right in double arithmetic so the score is
    reproducible bit for bit.
    """
    invoice = F.least(_num("Invoice_Difference"), F.lit(w.invoice_cap))
    return (
        _num("Quantity_Difference") * w.quantity
        + invoice * w.invoice / 1000.0
        + _num("Delivery_Delay_Days") * w.delay
        + _num("Weight_Difference") * w.weight / 100.0
        + _flag("Missing_Signature").cast("int") * w.missing_signature
        + _flag("POD_Missing").cast("int") * w.missing_pod
    )


def risk_level(score="Risk_Score", w: RiskWeights = DEFAULT_SETTINGS.risk) -> F.Column:
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s >= w.critical, "Critical")
        .when(s >= w.high, "High")
        .when(s >= w.medium, "Medium")
        .otherwise("Low")
    )


def recommended_action(w: RiskWeights = DEFAULT_SETTINGS.risk) -> F.Column:
    """First matching rule wins; signature and weight play no part."""
    return (
        F.when(_flag("POD_Missing"), "Request POD confirmation")
        .when(_num("Quantity_Difference") > 0, "Verify package count")
        .when(_num("Invoice_Difference") > w.invoice_mismatch, "Investigate invoice mismatch")
        .when(_num("Delivery_Delay_Days") > w.long_delay, "Review carrier performance")
        .otherwise("Auto approve payment")
    )


def detected_issues() -> F.Column:
    """Ordered list of issue texts, or only 'No issues detected'."""
    qty = _num("Quantity_Difference")
    inv = _num("Invoice_Difference")
    delay = _num("Delivery_Delay_Days")
    weight = _num("Weight_Difference")
    issues = F.array_compact(
        F.array(
            F.when(_flag("POD_Missing"), F.lit("Missing POD")),
            F.when(_flag("Missing_Signature"), F.lit("Missing signature")),
            F.when(qty > 0, F.concat(F.lit("Quantity mismatch: "), truncated_integer_text(qty), F.lit(" packages"))),
            F.when(inv > 0, F.concat(F.lit("Invoice discrepancy: ₹"), truncated_integer_text(inv))),
            F.when(delay > 0, F.concat(F.lit("Delivery delay: "), truncated_integer_text(delay), F.lit(" days"))),
            F.when(weight > 0, F.concat(F.lit("Weight mismatch: "), python_round_text(weight, 2), F.lit(" kg"))),
        )
    )
    return F.when(F.size(issues) > 0, issues).otherwise(F.array(F.lit("No issues detected")))


def investigation() -> F.Column:
    impact = F.when(_flag("POD_Missing") | (_num("Quantity_Difference") > 0), "High").otherwise("Low")
    return F.struct(
        F.col("Shipment_ID").alias("Shipment_ID"),
        detected_issues().alias("Detected_Issues"),
        impact.alias("Operational_Impact"),
        _num("Invoice_Difference").cast("long").alias("Financial_Risk"),
        F.col("Recommended_Action").alias("Suggested_Action"),
    )


def add_risk(df: DataFrame, w: RiskWeights = DEFAULT_SETTINGS.risk) -> DataFrame:
    """Add Risk_Score, Risk_Level, Recommended_Action and Investigation."""
    scored = df.withColumn("Risk_Score", risk_score(w))
    scored = scored.withColumns(
        {"Risk_Level": risk_level("Risk_Score", w), "Recommended_Action": recommended_action(w)}
    )
    return scored.withColumn("Investigation", investigation())
