"""Thresholds, weights and bounds used across the audit.

Every value is a parameter; the defaults are the business rules the
operators are documented with.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ClampBounds:
    """Upper bounds of the plausible range [0, max] per column family."""

    money: float = 1_000_000.0
    weight: float = 50_000.0
    packages: float = 10_000.0
    delay_days: float = 90.0


@dataclass(frozen=True)
class ValidationRules:
    invoice_cap: float = 100_000.0
    delay_min: float = 0.0
    delay_max: float = 90.0
    weight_ratio: float = 0.5


@dataclass(frozen=True)
class RiskWeights:
    quantity: float = 5.0
    invoice: float = 3.0
    invoice_cap: float = 10_000.0
    delay: float = 4.0
    weight: float = 2.0
    missing_signature: float = 20.0
    missing_pod: float = 30.0
    # Risk_Level bands (lower edges, inclusive).
    medium: float = 25.0
    high: float = 60.0
    critical: float = 120.0
    # Recommended_Action triggers (strict).
    invoice_mismatch: float = 100.0
    long_delay: float = 2.0


@dataclass(frozen=True)
class FraudRules:
    driver_min_high_risk: int = 2
    carrier_min_mismatches: int = 2
    inflation_ratio: float = 1.25
    min_missing_pod: int = 2
    invoice_mismatch: float = 100.0
    missing_invoice_repeats: bool = True  # rows without an invoice number are duplicates of each other


@dataclass(frozen=True)
class InsightRules:
    mismatch_over: float = 100.0
    suspicious_mismatch_rate: float = 0.3
    suspicious_missing_pod: int = 2
    suspicious_mean_delay: float = 3.0
    exposure_alert: float = 100_000.0
    mean_delay_alert: float = 2.0
    compliance_alert: float = 90.0
    long_delay: float = 2.0
    weight_leak_per_kg: float = 2.0
    package_leak_each: float = 50.0


@dataclass(frozen=True)
class AuditSettings:
    """All tunable rules of one audit run."""

    bounds: ClampBounds = field(default_factory=ClampBounds)
    validation: ValidationRules = field(default_factory=ValidationRules)
    risk: RiskWeights = field(default_factory=RiskWeights)
    fraud: FraudRules = field(default_factory=FraudRules)
    insights: InsightRules = field(default_factory=InsightRules)
    # Interquartile clipping of the three measured gaps; turning it off keeps
    # each row's score independent of the rest of the batch.
    clip_outliers: bool = True
    iqr_factor: float = 1.5


DEFAULT_SETTINGS = AuditSettings()
