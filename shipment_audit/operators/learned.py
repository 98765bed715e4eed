"""A learned fraud score: logistic regression over row and group features.

The rule flags say whether a shipment was flagged; the model learns a
probability from the measured gaps and from how the shipment's carrier,
driver and invoice number behave across the batch, so shipments near a rule
threshold get a graded score instead of a yes/no.  Group features are plain
aggregates joined back by key (adaptive execution broadcasts them when
small), and training is Spark ML's distributed L-BFGS.  Shipments are split
into training and held-out sets by a hash of their key, so the split is
deterministic and a shipment never straddles both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_FEATURES = [
    "Quantity_Difference",
    "Invoice_Difference",
    "Delivery_Delay_Days",
    "Weight_Difference",
    "signature_missing",
    "pod_missing",
    "billed_ratio",
    "carrier_high_risk",
    "carrier_mismatches",
    "carrier_missing_pod",
    "driver_high_risk",
    "driver_missing_pod",
    "invoice_rows",
]


def fraud_features(scored: DataFrame, flags: DataFrame) -> DataFrame:
    """One feature row per scored row, with `label` = its shipment is rule-flagged."""
    high = F.col("Risk_Level").isin("High", "Critical").cast("double")
    mismatch = ((F.col("Invoice_Difference") > 100) | (F.col("Quantity_Difference") > 0)).cast("double")
    missing = F.col("POD_Missing").cast("double")
    carrier = scored.filter(F.col("Transport_Company").isNotNull()).groupBy("Transport_Company").agg(
        F.sum(high).alias("carrier_high_risk"),
        F.sum(mismatch).alias("carrier_mismatches"),
        F.sum(missing).alias("carrier_missing_pod"),
    )
    driver = scored.filter(F.col("Driver_Name").isNotNull()).groupBy("Driver_Name").agg(
        F.sum(high).alias("driver_high_risk"), F.sum(missing).alias("driver_missing_pod")
    )
    invoices = scored.groupBy(F.col("Invoice_ID").alias("_inv")).agg(F.count(F.lit(1)).cast("double").alias("invoice_rows"))
    labels = flags.select(F.col("Shipment_ID").alias("_flagged"), F.lit(1.0).alias("label"))
    rows = (
        scored.join(carrier, "Transport_Company", "left")
        .join(driver, "Driver_Name", "left")
        .join(invoices, scored["Invoice_ID"].eqNullSafe(invoices["_inv"]), "left")
        .join(labels, scored["Shipment_ID"].eqNullSafe(labels["_flagged"]), "left")
    )
    values = {
        "signature_missing": F.col("Missing_Signature").cast("double"),
        "pod_missing": F.col("POD_Missing").cast("double"),
        "billed_ratio": F.coalesce(F.try_divide("Total_Invoice_Amount", "Expected_Amount"), F.lit(0.0)),
        "label": F.coalesce(F.col("label"), F.lit(0.0)),
    }
    out = rows.withColumns(values)
    out = out.fillna(0.0, subset=[c for c in ROW_FEATURES if c not in values])
    return out.select("Shipment_ID", *ROW_FEATURES, "label")


def _held_out(df: DataFrame, fraction: float) -> F.Column:
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("Shipment_ID"), F.lit(""))), F.lit(1000))
    return bucket < int(round(fraction * 1000))


@dataclass
class FraudModel:
    model: LogisticRegressionModel
    held_out_auc: float | None


def train_fraud_model(features: DataFrame, held_out_fraction: float = 0.2, max_iter: int = 50) -> FraudModel:
    """Fit on shipments outside the held-out hash range; report held-out ROC AUC."""
    assembled = VectorAssembler(inputCols=ROW_FEATURES, outputCol="features").transform(features)
    test_mask = _held_out(assembled, held_out_fraction)
    train = assembled.filter(~test_mask)
    test = assembled.filter(test_mask)
    model = LogisticRegression(maxIter=max_iter, regParam=1e-4, labelCol="label").fit(train)
    auc = None
    scored_test = model.transform(test)
    if scored_test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored_test)
    return FraudModel(model=model, held_out_auc=auc)


def learned_fraud_risk(features: DataFrame, fraud_model: FraudModel) -> DataFrame:
    """Per shipment: the highest predicted fraud probability of its rows, and the rule label."""
    assembled = VectorAssembler(inputCols=ROW_FEATURES, outputCol="features").transform(features)
    predicted = fraud_model.model.transform(assembled).withColumn(
        "p", vector_to_array(F.col("probability"))[1]
    )
    return predicted.groupBy("Shipment_ID").agg(
        F.max("p").alias("Fraud_Probability"),
        (F.max("p") >= 0.5).alias("Predicted_Fraud"),
        (F.max("label") > 0).alias("Rule_Flagged"),
    )
