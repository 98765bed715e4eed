"""Three-way matching of documents and the discrepancy measures of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit import schemas
from shipment_audit.functions import (
    missing_as_zero,
    own_key_if_missing,
    parse_document_time,
    whole_days_between,
)

_LR_KEY = "_lr_shipment"
_POD_KEY = "_pod_shipment"
_INV_KEY = "_inv_shipment"
_SHARE = "_share"
# Columns that every measure needs anyway, so that no other one is read and shuffled for the key.
_SPREAD_BY = ["LR_Number", "Package_Count", "Weight_KG", "Charged_Weight", "Freight"]

#: A shipment with more matched rows than this is dealt over several tasks by `match_crowded_documents`.
ROWS_PER_SHARE = 100_000

#: Columns without which a gap cannot be measured.
GAP_COLUMNS = {
    "Quantity_Difference": ["Package_Count", "Received_Packages"],
    "Weight_Difference": ["Weight_KG", "Charged_Weight"],
    "Invoice_Difference": ["Total_Invoice_Amount"],
}


def match_documents(lr: DataFrame, pod: DataFrame, invoice: DataFrame, within: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Receipts left-joined to proofs, then to invoices, on the exact shipment key.

    Every receipt row survives; duplicate keys multiply rows and nothing is
    deduplicated.  A null key matches nothing: such receipts get a join key of
    their own, which spreads them over all tasks.  Orphan proofs and invoices
    drop out.  Both joins use the same key, so the receipts are shuffled once.
    Because of that, Spark only splits a frequent key where
    `spark.sql.adaptive.forceOptimizeSkewedJoin` is true, as it is while
    `materialize` writes a table.

    Columns named in `within` (such as a sender) must be equal too, and come first in the result.
    With `tasks`, so many tasks match the receipts, however small the tables are.
    """
    pod_side = pod.select(
        F.col(schemas.KEY).alias(_POD_KEY), *schemas.names(schemas.POD_COLUMNS)[1:], *(F.col(c).alias(f"_pod_{c}") for c in within)
    )
    inv_side = invoice.select(
        F.col(schemas.KEY).alias(_INV_KEY), *schemas.names(schemas.INVOICE_COLUMNS)[1:], *(F.col(c).alias(f"_inv_{c}") for c in within)
    )
    names = schemas.names(schemas.LR_COLUMNS)
    receipts = lr.select(*within, *names, own_key_if_missing(schemas.KEY, *_SPREAD_BY).alias(_LR_KEY))
    if tasks:
        receipts = receipts.repartition(tasks, _LR_KEY, *within)
    same_pod = [F.col(_LR_KEY) == F.col(_POD_KEY), *(F.col(c) == F.col(f"_pod_{c}") for c in within)]
    same_invoice = [F.col(_LR_KEY) == F.col(_INV_KEY), *(F.col(c) == F.col(f"_inv_{c}") for c in within)]
    joined = receipts.join(pod_side, same_pod, "left").join(inv_side, same_invoice, "left")
    return joined.select(*within, *schemas.MATCHED_COLUMNS)


def match_crowded_documents(lr: DataFrame, pod: DataFrame, invoice: DataFrame) -> DataFrame:
    """`match_documents` where one key may have very many documents of every kind, such as a placeholder `-`.

    Its documents are few, but their combinations are not, and one task would
    make them all.  So the receipts of such a key are dealt into shares, each
    with a copy of the key's proofs and invoices.  The tables are read twice.
    """

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(schemas.KEY).isNotNull()).groupBy(schemas.KEY).agg(F.count(F.lit(1)).cast("double").alias(name))

    counts = count(lr, "_receipts").join(count(pod, "_proofs"), schemas.KEY, "left").join(count(invoice, "_invoices"), schemas.KEY, "left")
    rows = F.col("_receipts") * F.coalesce("_proofs", F.lit(1.0)) * F.coalesce("_invoices", F.lit(1.0))
    shares = F.least(F.col("_receipts"), F.ceil(rows / ROWS_PER_SHARE)).cast("int")
    crowded = counts.where(rows > ROWS_PER_SHARE).select(F.col(schemas.KEY).alias("_crowded"), shares.alias("_shares"))

    def marked(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(crowded), F.col(schemas.KEY) == F.col("_crowded"), "left")

    def copied(df: DataFrame) -> DataFrame:
        every = F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1)
        return marked(df).select(*df.columns, F.explode(every).alias(_SHARE))

    own = F.pmod(F.xxhash64(*schemas.names(schemas.LR_COLUMNS)), F.coalesce("_shares", F.lit(1))).cast("int")
    dealt = marked(lr).select(*lr.columns, own.alias(_SHARE))
    tasks = int(lr.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return match_documents(dealt, copied(pod), copied(invoice), within=[_SHARE], tasks=tasks).drop(_SHARE)


def quantity_difference() -> F.Column:
    return F.abs(missing_as_zero("Package_Count") - missing_as_zero("Received_Packages"))


def expected_amount() -> F.Column:
    return (
        missing_as_zero("Freight")
        + missing_as_zero("Loading_Charges")
        + missing_as_zero("Unloading_Charges")
    )


def invoice_difference(expected: F.Column | None = None) -> F.Column:
    expected = expected_amount() if expected is None else expected
    return F.abs(expected - missing_as_zero("Total_Invoice_Amount"))


def weight_difference() -> F.Column:
    return F.abs(missing_as_zero("Weight_KG") - missing_as_zero("Charged_Weight"))


def delivery_delay(dispatch="Dispatch_Date", delivery="Delivery_Date") -> F.Column:
    """Whole days from dispatch to delivery, parsing document dates first."""
    return whole_days_between(parse_document_time(dispatch), parse_document_time(delivery))


def missing_signature() -> F.Column:
    return F.col("Signature_Available").eqNullSafe("No")


def missing_pod() -> F.Column:
    return ~F.col("Status").eqNullSafe("Delivered")


# Parsed dates ride along with the measured rows so each text is parsed once.
PARSED_DATES = {"Dispatch_Date": "Dispatch_Time", "Delivery_Date": "Delivery_Time"}


def add_discrepancies(matched: DataFrame) -> DataFrame:
    """Add the seven uncleaned measures to matched rows.

    The date texts stay as they are; their parsed values are carried in
    `Dispatch_Time` and `Delivery_Time` for `parse_dates`.
    """
    return matched.withColumns(
        {
            "Quantity_Difference": quantity_difference(),
            "Expected_Amount": expected_amount(),
            "Dispatch_Time": parse_document_time("Dispatch_Date"),
            "Delivery_Time": parse_document_time("Delivery_Date"),
        }
    ).withColumns(
        {
            "Invoice_Difference": F.abs(
                F.col("Expected_Amount") - missing_as_zero("Total_Invoice_Amount")
            ),
            "Weight_Difference": weight_difference(),
            "Delivery_Delay_Days": whole_days_between("Dispatch_Time", "Delivery_Time"),
            "Missing_Signature": missing_signature(),
            "POD_Missing": missing_pod(),
        }
    )


def parse_dates(df: DataFrame) -> DataFrame:
    """Turn the dispatch and delivery texts into TIMESTAMP_NTZ by the ISO rule."""
    if all(parsed in df.columns for parsed in PARSED_DATES.values()):
        replaced = df.withColumns({text: F.col(parsed) for text, parsed in PARSED_DATES.items()})
        return replaced.drop(*PARSED_DATES.values())
    return df.withColumns({text: parse_document_time(text) for text in PARSED_DATES})
