"""The scoring job: match, measure, validate, clean, clip and score."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit import schemas
from shipment_audit.operators import clean, reconcile, risk, validate
from shipment_audit.operators.clean import Fence
from shipment_audit.plans.storage import materialize
from shipment_audit.settings import DEFAULT_SETTINGS, AuditSettings
from shipment_audit.sources.documents import Documents


#: What every measure, clip and risk rule works on.
MEASURES = [
    "Quantity_Difference",
    "Expected_Amount",
    "Invoice_Difference",
    "Weight_Difference",
    "Delivery_Delay_Days",
    "Missing_Signature",
    "POD_Missing",
]

_BROKEN = "Broken_Rules"


@dataclass
class ScoredBatch:
    """A scored batch and the intermediate tables it was built from."""

    measured: DataFrame  # matched rows with the seven uncleaned measures
    filled: DataFrame  # after charge floors, delay clamp, bounds and fills
    fences: list[Fence]  # interquartile fences of this batch
    scored: DataFrame  # the 43-column scored table
    violations: DataFrame  # violations of each validation rule


def measure(docs: Documents, crowded: bool = False) -> DataFrame:
    """Matched rows plus the seven uncleaned measures (dates still text).

    A gap is 0 in all rows if the documents lack a column that it needs.
    Documents are `crowded` if one key may have very many of every kind.
    """
    match = reconcile.match_crowded_documents if crowded else reconcile.match_documents
    measured = reconcile.add_discrepancies(match(docs.lr, docs.pod, docs.invoice))
    unknown = [gap for gap, needed in reconcile.GAP_COLUMNS.items() if docs.absent & set(needed)]
    return measured.withColumns({gap: F.lit(0.0) for gap in unknown}) if unknown else measured


def prepare(measured: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Parse dates, validate, drop the flags, clamp to bounds and fill gaps.

    Only row-local expressions: this stage never shuffles.
    """
    validated = validate.validate(reconcile.parse_dates(measured), settings.validation)
    stripped = clean.strip_flags(validated)
    return clean.fill_missing(clean.clamp_bounds(stripped, settings.bounds))


def score_prepared(filled: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS):
    """Clip the gaps to this batch's fences and add the risk columns."""
    if settings.clip_outliers:
        clipped, fences = clean.clip_outliers(filled, settings.bounds, settings.iqr_factor)
    else:
        clipped, fences = filled, []
    scored = risk.add_risk(clipped, settings.risk)
    scored = scored.select(*(c for c in schemas.SCORED_COLUMNS if c in scored.columns))
    return scored, fences


def score_shipments(
    docs: Documents,
    settings: AuditSettings = DEFAULT_SETTINGS,
    materialize_stage: bool = True,
    columns: Iterable[str] | None = None,
    crowded: bool = False,
) -> ScoredBatch:
    """Score every matched row of a batch.

    The cleaned, unclipped table is the one batch-wide dependency (its
    quartiles set every row's fences), so it is written once to the shared
    work folder; the quartile passes and every consumer of the scored table
    then read columnar files instead of re-running the joins.  So does the count
    of violations, for which each row keeps the rules that it broke.
    With `columns`, it holds only those document columns besides
    the shipment key and the measures, and so does the scored table.
    `crowded` is that of `measure`.
    """
    measured = measure(docs, crowded)
    marked = measured.withColumn(_BROKEN, validate.violation_bits(settings.validation)) if columns is None else measured
    filled = prepare(marked, settings)
    if columns is not None:
        wanted = {schemas.KEY, *MEASURES, *columns}
        filled = filled.select(*(c for c in filled.columns if c in wanted))
    if materialize_stage:
        filled = materialize(filled, "prepared")
    if columns is None:
        violations = validate.summarise_bits(filled, _BROKEN)
        filled = filled.drop(_BROKEN)
    else:
        violations = validate.validation_summary(measured, settings.validation)
    scored, fences = score_prepared(filled, settings)
    return ScoredBatch(measured=measured, filled=filled, fences=fences, scored=scored, violations=violations)
