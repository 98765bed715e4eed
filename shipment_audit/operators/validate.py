"""Validation flags over measured rows.

Flags are boolean columns whose names start with `_`; none of them drops a
row.  A comparison with null is false, so every flag is wrapped in
`coalesce(..., false)` and is never null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit.functions import clamp, floor_at_zero, missing_as_zero, nan_to_null
from shipment_audit.settings import DEFAULT_SETTINGS, ValidationRules

CHARGES = ["Freight", "Loading_Charges", "Unloading_Charges"]

FLAG_COLUMNS = [
    "_valid_Freight",
    "_valid_Loading_Charges",
    "_valid_Unloading_Charges",
    "_invoice_diff_over_cap",
    "_delay_out_of_bounds",
    "_weight_mismatch_high",
    "_package_inconsistent",
    "_validation_flagged",
]


def _flag(condition) -> F.Column:
    return F.coalesce(condition, F.lit(False))


def charge_is_valid(name: str) -> F.Column:
    """True when the stored charge is 0 or more; negative or null is invalid."""
    return _flag(nan_to_null(name) >= 0)


def validate_charges(df: DataFrame) -> DataFrame:
    """Add `_valid_<charge>` and raise negative charges to 0 (nulls stay null)."""
    flags = {f"_valid_{c}": charge_is_valid(c) for c in CHARGES}
    return df.withColumns(flags).withColumns({c: floor_at_zero(nan_to_null(c)) for c in CHARGES})


def invoice_over_cap(rules: ValidationRules) -> F.Column:
    return _flag(F.col("Invoice_Difference") > rules.invoice_cap)


def validate_invoice_cap(df: DataFrame, rules: ValidationRules = DEFAULT_SETTINGS.validation) -> DataFrame:
    """Flag rows whose invoice gap exceeds the cap; the gap is left unchanged."""
    return df.withColumn("_invoice_diff_over_cap", invoice_over_cap(rules))


def delay_out_of_bounds(rules: ValidationRules) -> F.Column:
    delay = missing_as_zero("Delivery_Delay_Days")
    return ~delay.between(rules.delay_min, rules.delay_max)


def validate_delay(df: DataFrame, rules: ValidationRules = DEFAULT_SETTINGS.validation) -> DataFrame:
    """Flag delays outside [min, max] (null counts as 0), then clamp them."""
    return df.withColumn("_delay_out_of_bounds", delay_out_of_bounds(rules)).withColumn(
        "Delivery_Delay_Days",
        clamp(missing_as_zero("Delivery_Delay_Days"), rules.delay_min, rules.delay_max),
    )


def weight_mismatch(rules: ValidationRules) -> F.Column:
    weight = nan_to_null("Weight_KG")
    charged = nan_to_null("Charged_Weight")
    threshold = F.coalesce(weight * rules.weight_ratio, F.lit(0.0))
    return _flag(F.abs(weight - charged) > threshold)


def validate_weight(df: DataFrame, rules: ValidationRules = DEFAULT_SETTINGS.validation) -> DataFrame:
    """Flag charged weights that differ from the actual weight by more than the ratio."""
    return df.withColumn("_weight_mismatch_high", weight_mismatch(rules))


def package_inconsistent() -> F.Column:
    return _flag(nan_to_null("Received_Packages") > nan_to_null("Package_Count"))


def validate_packages(df: DataFrame) -> DataFrame:
    """Flag rows where more packages were received than dispatched."""
    return df.withColumn("_package_inconsistent", package_inconsistent())


def validation_flagged(df: DataFrame) -> DataFrame:
    """Row-level OR of every failed rule (an invalid charge counts as failed)."""
    failed = [~F.col(f"_valid_{c}") for c in CHARGES] + [
        F.col("_invoice_diff_over_cap"),
        F.col("_delay_out_of_bounds"),
        F.col("_weight_mismatch_high"),
        F.col("_package_inconsistent"),
    ]
    any_failed = failed[0]
    for cond in failed[1:]:
        any_failed = any_failed | cond
    return df.withColumn("_validation_flagged", any_failed)


def validate(df: DataFrame, rules: ValidationRules = DEFAULT_SETTINGS.validation) -> DataFrame:
    """All validation steps in order, adding the eight flag columns."""
    out = validate_charges(df)
    out = validate_invoice_cap(out, rules)
    out = validate_delay(out, rules)
    out = validate_weight(out, rules)
    out = validate_packages(out)
    return validation_flagged(out)


def violations(rules: ValidationRules = DEFAULT_SETTINGS.validation) -> dict[str, F.Column]:
    """The condition that breaks each rule, on values before validation."""
    return {
        **{f"negative_{c}": nan_to_null(c) < 0 for c in CHARGES},
        "invoice_diff_over_cap": invoice_over_cap(rules),
        "delay_out_of_bounds": delay_out_of_bounds(rules),
        "weight_mismatch_high": weight_mismatch(rules),
        "package_inconsistent": package_inconsistent(),
    }


def violation_bits(rules: ValidationRules = DEFAULT_SETTINGS.validation) -> F.Column:
    """One bit for each broken rule, in the order of `violations`, so that a stored table can be summarised later."""
    return sum((F.when(broken, 1 << i).otherwise(0) for i, broken in enumerate(violations(rules).values())), F.lit(0))


def summarise_bits(df: DataFrame, bits: str) -> DataFrame:
    """Violations per rule in a column of `violation_bits`."""
    counts = df.agg(*(F.count_if(F.col(bits).bitwiseAND(1 << i) != 0).alias(name) for i, name in enumerate(violations())))
    return counts.unpivot([], counts.columns, "Rule", "Violations").select("Rule", F.col("Violations").cast("long").alias("Violations"))


def validation_summary(measured: DataFrame, rules: ValidationRules = DEFAULT_SETTINGS.validation) -> DataFrame:
    """Violations per rule, counted on values before validation (one aggregate)."""
    return summarise_bits(measured.select(violation_bits(rules).alias("bits")), "bits")
