"""Cleaning: clamp to plausible ranges, fill gaps, clip outliers, drop flags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_audit.functions import clamp, nan_to_null
from shipment_audit.operators.quantiles import approximate_quantiles, exact_quantiles
from shipment_audit.settings import ClampBounds, DEFAULT_SETTINGS

MONEY_COLUMNS = [
    "Freight",
    "Loading_Charges",
    "Unloading_Charges",
    "Total_LR_Amount",
    "Freight_Charge",
    "Fuel_Surcharge",
    "Subtotal",
    "Tax",
    "Total_Invoice_Amount",
    "Expected_Amount",
    "Invoice_Difference",
]
WEIGHT_COLUMNS = ["Weight_KG", "Charged_Weight", "Weight_Difference"]
PACKAGE_COLUMNS = ["Package_Count", "Received_Packages", "Quantity_Difference"]
DELAY_COLUMNS = ["Delivery_Delay_Days"]

FILLED_COLUMNS = [
    "Package_Count",
    "Received_Packages",
    "Weight_KG",
    "Charged_Weight",
    "Quantity_Difference",
    "Invoice_Difference",
    "Weight_Difference",
    "Delivery_Delay_Days",
]

CLIPPED_COLUMNS = ["Invoice_Difference", "Delivery_Delay_Days", "Weight_Difference"]


def clamp_limits(bounds: ClampBounds) -> dict[str, float]:
    """Upper bound of each clamped column."""
    limits = {}
    limits.update({c: bounds.money for c in MONEY_COLUMNS})
    limits.update({c: bounds.weight for c in WEIGHT_COLUMNS})
    limits.update({c: bounds.packages for c in PACKAGE_COLUMNS})
    limits.update({c: bounds.delay_days for c in DELAY_COLUMNS})
    return limits


def clamp_bounds(df: DataFrame, bounds: ClampBounds = DEFAULT_SETTINGS.bounds) -> DataFrame:
    """Clamp 18 columns to [0, max], keeping nulls (NaN counts as null)."""
    return df.withColumns(
        {c: clamp(nan_to_null(c), 0.0, hi) for c, hi in clamp_limits(bounds).items()}
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Null counts, weights and gaps become 0; money columns stay as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in FILLED_COLUMNS})


@dataclass(frozen=True)
class Fence:
    """Interquartile fences of one column; `lower`/`upper` are None when IQR is 0."""

    column: str
    q25: float | None
    q75: float | None
    lower: float | None
    upper: float | None


def _fence(column: str, q25, q75, factor: float) -> Fence:
    if q25 is None or q75 is None:
        return Fence(column, q25, q75, None, None)
    iqr = q75 - q25
    if iqr > 0:
        return Fence(column, q25, q75, max(0.0, q25 - factor * iqr), q75 + factor * iqr)
    return Fence(column, q25, q75, None, None)


def outlier_fences(
    filled: DataFrame,
    bounds: ClampBounds = DEFAULT_SETTINGS.bounds,
    factor: float = DEFAULT_SETTINGS.iqr_factor,
    columns: list[str] = CLIPPED_COLUMNS,
) -> list[Fence]:
    """Exact quartile fences of the whole batch (runs a few small Spark jobs).

    After clamping and filling, every value lies in [0, max] of its family,
    which lets the first histogram pass double as the row count.
    """
    limits = clamp_limits(bounds)
    q = exact_quantiles(filled, columns, [0.25, 0.75], domains={c: (0.0, limits[c]) for c in columns})
    return [_fence(c, q[c]["quantiles"][0], q[c]["quantiles"][1], factor) for c in columns]


def approximate_outlier_fences(
    filled: DataFrame,
    rank_error: float = 0.01,
    factor: float = DEFAULT_SETTINGS.iqr_factor,
    columns: list[str] = CLIPPED_COLUMNS,
) -> DataFrame:
    """Fences from one-pass quantile sketches, for batches too large for exact ones.

    Lazy: returns one row per column with Q25, Q75, Lower_Fence, Upper_Fence.
    """
    sketch = approximate_quantiles(filled, columns, [0.25, 0.75], rank_error)
    rows = []
    for c in columns:
        q25 = F.col(f"q_{c}")[0]
        q75 = F.col(f"q_{c}")[1]
        iqr = q75 - q25
        rows.append(
            F.struct(
                F.lit(c).alias("Column"),
                q25.alias("Q25"),
                q75.alias("Q75"),
                F.when(iqr > 0, F.greatest(F.lit(0.0), q25 - factor * iqr)).alias("Lower_Fence"),
                F.when(iqr > 0, q75 + factor * iqr).alias("Upper_Fence"),
            )
        )
    return sketch.select(F.inline(F.array(*rows)))


def clip_to_fences(df: DataFrame, fences: list[Fence]) -> DataFrame:
    """Clamp each column to its fences; columns with IQR 0 stay unchanged."""
    changes = {f.column: clamp(f.column, f.lower, f.upper) for f in fences if f.lower is not None}
    return df.withColumns(changes) if changes else df


def clip_outliers(
    filled: DataFrame,
    bounds: ClampBounds = DEFAULT_SETTINGS.bounds,
    factor: float = DEFAULT_SETTINGS.iqr_factor,
) -> tuple[DataFrame, list[Fence]]:
    """Clip the three gaps to interquartile fences of the whole batch; no row is dropped."""
    fences = outlier_fences(filled, bounds, factor)
    return clip_to_fences(filled, fences), fences


def outlier_summary(filled: DataFrame, fences: list[Fence]) -> DataFrame:
    """Quartiles, fences and rows strictly outside them, one row per clipped column."""
    counts = []
    for i, f in enumerate(fences):
        if f.lower is None:
            counts.append(F.lit(0).cast("long").alias(f"o{i}"))
        else:
            c = F.col(f.column)
            counts.append(F.count_if((c < f.lower) | (c > f.upper)).alias(f"o{i}"))
    agg = filled.agg(*counts)
    rows = [
        F.struct(
            F.lit(f.column).alias("Column"),
            F.lit(f.q25).cast("double").alias("Q25"),
            F.lit(f.q75).cast("double").alias("Q75"),
            F.lit(f.lower).cast("double").alias("Lower_Fence"),
            F.lit(f.upper).cast("double").alias("Upper_Fence"),
            F.col(f"o{i}").cast("long").alias("Outliers"),
        )
        for i, f in enumerate(fences)
    ]
    return agg.select(F.inline(F.array(*rows)))


def flag_columns(df: DataFrame) -> list[str]:
    """Names of every column starting with `_` (user columns so named included)."""
    return [c for c in df.columns if c.startswith("_")]


def strip_flags(df: DataFrame) -> DataFrame:
    """Drop every `_`-prefixed column before scoring."""
    return df.drop(*flag_columns(df))


def stripped_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The names `strip_flags` removes, one row each (derived from the schema)."""
    return spark.createDataFrame([(c,) for c in flag_columns(df)], "Column string")
