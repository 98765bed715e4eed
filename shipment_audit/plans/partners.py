"""Reconcile the uploads of many partners, each as a batch of its own.

Partners number their shipments alike and name columns in their own way.  All
of them are still scored in one job: the partner is part of the join key, and
the outlier fences are found for all partners at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit import schemas
from shipment_audit.functions import clamp
from shipment_audit.operators import clean, reconcile, risk
from shipment_audit.operators.quantiles import quantiles_by_group
from shipment_audit.plans.scoring import MEASURES, prepare
from shipment_audit.plans.storage import materialize
from shipment_audit.settings import DEFAULT_SETTINGS, AuditSettings
from shipment_audit.sources.uploads import file_headers, typed_documents

PARTNER = "partner_id"
FILE = ["upload_id", PARTNER, "doc_type"]

#: Document columns without which a gap cannot be measured.
NEEDED = {
    "Quantity_Difference": [("LR", "Package_Count"), ("POD", "Received_Packages")],
    "Weight_Difference": [("LR", "Weight_KG"), ("LR", "Charged_Weight")],
    "Invoice_Difference": [("INVOICE", "Total_Invoice_Amount")],
}


def header_names(mappings: DataFrame) -> DataFrame:
    """Each partner's column names per document type, as a map from theirs to the standard ones."""
    single = mappings.groupBy(PARTNER, "doc_type", "partner_column").agg(F.min("standard_column").alias("standard_column"))
    pairs = F.collect_list(F.struct("partner_column", "standard_column"))
    return single.groupBy(PARTNER, "doc_type").agg(F.map_from_entries(pairs).alias("names"))


def measurable_gaps(headers: DataFrame) -> DataFrame:
    """Per partner: for each gap, whether the partner's files have the columns that it needs."""

    def present(kind: str, column: str):
        return F.bool_or((F.col("doc_type") == kind) & F.array_contains("header", column.lower()))

    marks = []
    for gap, needed in NEEDED.items():
        mark = present(*needed[0])
        for one in needed[1:]:
            mark = mark & present(*one)
        marks.append(mark.alias(f"has_{gap}"))
    return headers.groupBy(F.col(PARTNER).alias("sender")).agg(*marks)


def score_partners(uploads: DataFrame, mappings: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Score every matched row of every partner's uploads, each partner as one batch.

    `uploads` holds the lines of the files (upload_id, partner_id, doc_type,
    line_no, line) and `mappings` the partners' own column names.  A gap that a
    partner's files cannot show is 0 in all of that partner's rows.
    """
    names = header_names(mappings)
    lr, pod, invoice = (typed_documents(uploads, kind, FILE, names) for kind in ("LR", "POD", "INVOICE"))
    measured = reconcile.add_discrepancies(reconcile.match_documents(lr, pod, invoice, within=[PARTNER]))
    gaps = measurable_gaps(file_headers(uploads, FILE, names))
    measured = measured.join(gaps, F.col(PARTNER) == F.col("sender"), "left")
    measured = measured.withColumns({gap: F.when(F.col(f"has_{gap}"), F.col(gap)).otherwise(F.lit(0.0)) for gap in NEEDED})
    rows = materialize(prepare(measured, settings).select(PARTNER, *schemas.ROW_IDS, *MEASURES), "partner-rows")

    if settings.clip_outliers:
        quartiles = quantiles_by_group(rows, PARTNER, clean.CLIPPED_COLUMNS, [0.25, 0.75]).withColumnRenamed(PARTNER, "sender")
        rows = rows.join(quartiles, F.col(PARTNER) == F.col("sender"), "left")
        rows = rows.withColumns({c: _clipped(c, settings.iqr_factor) for c in clean.CLIPPED_COLUMNS})
    shown = ["Quantity_Difference", "Invoice_Difference", "Weight_Difference", "Delivery_Delay_Days", "Risk_Score", "Risk_Level", "Recommended_Action"]
    return risk.add_risk(rows, settings.risk).select(PARTNER, *schemas.ROW_IDS, *shown)


def _clipped(column: str, factor: float):
    low, high = F.col(f"{column}_quantiles")[0], F.col(f"{column}_quantiles")[1]
    spread = high - low
    fenced = clamp(column, F.greatest(F.lit(0.0), low - factor * spread), high + factor * spread)
    return F.when(spread > 0, fenced).otherwise(F.col(column))
