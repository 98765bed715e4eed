"""A matched-shipment table kept up to date as documents arrive.

Layout under the store folder (all Parquet, partitioned by `attempt`):

* `documents/` — every applied document row, tagged with its kind.
* `matched/`   — for each batch, the recomputed match rows of the shipments
  it touched (plus receipts without a key, which never change), and one
  marker row per touched key so a shipment whose rows vanish is still
  replaced.
* `_log/`      — one empty file `<batch>__<attempt>` per committed batch,
  created atomically last.

Applying a batch writes only new partitions, then commits.  A batch id
already in the log is skipped, so a repeat changes nothing; an attempt cut
short is never committed and readers never see it.  The current table is a
merge-on-read view: each shipment's rows come from the latest committed
batch that touched it.  Every recomputation reads all documents of the
touched shipments received so far, so the result does not depend on arrival
order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_audit import schemas
from shipment_audit.operators.reconcile import add_discrepancies, match_documents
from shipment_audit.plans.storage import _hadoop_fs, list_names, new_token

MATCH_RESULT_COLUMNS = [
    "Shipment_ID",
    "LR_Number",
    "Delivery_ID",
    "Invoice_ID",
    "Quantity_Difference",
    "Expected_Amount",
    "Invoice_Difference",
    "Weight_Difference",
    "Delivery_Delay_Days",
    "Missing_Signature",
    "POD_Missing",
]

KINDS = {"LR": schemas.LR_COLUMNS, "POD": schemas.POD_COLUMNS, "INVOICE": schemas.INVOICE_COLUMNS}

# One wide row shape for every document kind.
_WIDE = []
for _cols in KINDS.values():
    for _name, _kind in _cols:
        if _name not in [n for n, _ in _WIDE]:
            _WIDE.append((_name, _kind))
WIDE_COLUMNS = _WIDE


def as_wide(df: DataFrame, kind: str, keep=()) -> DataFrame:
    """Document rows of one kind in the shared wide shape with a `kind` column.

    Extra columns named in `keep` (such as the arrival time) are carried along.
    """
    own = {name for name, _ in KINDS[kind]}
    cols = [F.lit(kind).alias("kind")]
    for name, typ in WIDE_COLUMNS:
        cols.append((F.col(name) if name in own else F.lit(None)).cast(typ).alias(name))
    cols.extend(F.col(k) for k in keep)
    return df.select(*cols)


def _of_kind(wide: DataFrame, kind: str) -> DataFrame:
    return wide.filter(F.col("kind") == kind).select(*schemas.names(KINDS[kind]))


def match_rows(wide: DataFrame) -> DataFrame:
    """Uncleaned match rows (identifiers and the seven measures) of wide documents."""
    matched = match_documents(_of_kind(wide, "LR"), _of_kind(wide, "POD"), _of_kind(wide, "INVOICE"))
    return add_discrepancies(matched).select(*MATCH_RESULT_COLUMNS)


class MatchedStore:
    """Incrementally maintained match table in `folder` (shared storage)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    # -- commit log -----------------------------------------------------------

    def _log(self) -> dict[str, tuple[str, int | None]]:
        """Committed batch id -> its latest attempt, and how many documents that has seen if it was recorded."""
        out = {}
        for name in list_names(self.spark, f"{self.folder}/_log"):  # in order, so that a later attempt wins
            if "__" in name:
                batch, attempt, *documents = name.split("__")
                out[batch] = attempt, int(documents[0]) if documents else None
        return out

    def committed(self) -> dict[str, str]:
        """Committed batch id -> attempt."""
        return {batch: attempt for batch, (attempt, _) in self._log().items()}

    def documents_seen(self) -> dict[str, int]:
        """Committed day -> how many of its documents had arrived when it was last applied."""
        return {batch: documents or 0 for batch, (_, documents) in self._log().items()}

    def _record(self, batch: str, entry: str) -> bool:
        fs, path = _hadoop_fs(self.spark, f"{self.folder}/_log/{batch}__{entry}")
        return bool(fs.createNewFile(path))

    # -- reading ------------------------------------------------------------------

    def _read(self, table: str, attempts) -> DataFrame | None:
        attempts = list(attempts)
        if not attempts:
            return None
        df = self.spark.read.option("basePath", f"{self.folder}/{table}").parquet(
            *[f"{self.folder}/{table}/attempt={a}" for a in attempts]
        )
        return df

    def documents(self) -> DataFrame | None:
        return self._read("documents", self.committed().values())

    def current(self) -> DataFrame:
        """The table as of the last committed batch."""
        committed = self.committed()
        matched = self._read("matched", committed.values())
        if matched is None:
            return self._empty()
        keyed = matched.filter(F.col("Shipment_ID").isNotNull())
        latest = keyed.groupBy("Shipment_ID").agg(F.max("batch").alias("batch"))
        current = keyed.join(latest, ["Shipment_ID", "batch"], "left_semi")
        unkeyed = matched.filter(F.col("Shipment_ID").isNull())
        return current.unionByName(unkeyed).filter(~F.col("marker")).select(*MATCH_RESULT_COLUMNS)

    def _empty(self) -> DataFrame:
        schema = ", ".join(
            f"{c} {'string' if c in schemas.ROW_IDS else ('boolean' if c in ('Missing_Signature', 'POD_Missing') else 'double')}"
            for c in MATCH_RESULT_COLUMNS
        )
        return self.spark.createDataFrame([], schema)

    # -- applying ---------------------------------------------------------------

    def prepare_rows(self, batch: str, arrived: DataFrame, history: DataFrame, attempt: str | None = None) -> str:
        """Write a batch's replacement rows under a new, uncommitted attempt; return it.

        `history` must include `arrived`.  Nothing is visible to readers
        until `commit` records the attempt.
        """
        attempt = attempt or f"{batch}-{new_token()}"
        touched = arrived.filter(F.col("Shipment_ID").isNotNull()).select("Shipment_ID").distinct()
        related = history.join(touched, "Shipment_ID", "left_semi")
        unkeyed = arrived.filter(F.col("Shipment_ID").isNull() & (F.col("kind") == "LR"))
        rows = match_rows(related.unionByName(unkeyed)).withColumn("marker", F.lit(False))
        markers = touched.select(
            *[
                (F.col(c) if c == "Shipment_ID" else F.lit(None).cast(rows.schema[c].dataType)).alias(c)
                for c in MATCH_RESULT_COLUMNS
            ],
            F.lit(True).alias("marker"),
        )
        # Each attempt writes its own folder, so attempts can be prepared concurrently.
        rows.unionByName(markers).withColumn("batch", F.lit(batch)).write.mode("errorifexists").parquet(
            f"{self.folder}/matched/attempt={attempt}"
        )
        return attempt

    def prepare_days(self, days: list[str], documents: DataFrame) -> dict[str, str]:
        """Write the replacement rows of several days at once; returns each day's attempt.

        `documents` holds wide rows with a text `day` (yyyy-MM-dd).  Every
        shipment is matched once for each of `days` that touched it, from its
        documents up to that day: the day becomes part of the join key.
        """
        token = new_token()
        keyed = documents.filter(F.col("Shipment_ID").isNotNull())
        touched = keyed.filter(F.col("day").isin(days)).select("Shipment_ID", F.col("day").alias("batch")).distinct()
        known = keyed.join(touched, "Shipment_ID").filter(F.col("day") <= F.col("batch"))
        known = known.withColumn("Shipment_ID", F.concat("batch", F.lit("|"), "Shipment_ID"))
        unkeyed = documents.filter(F.col("Shipment_ID").isNull() & (F.col("kind") == "LR") & F.col("day").isin(days))
        unkeyed = unkeyed.withColumn("Shipment_ID", F.concat("day", F.lit("!")))
        rows = match_rows(known.drop("batch", "day").unionByName(unkeyed.drop("day"))).withColumns(
            {
                "batch": F.substring("Shipment_ID", 1, 10),
                "Shipment_ID": F.when(F.substring("Shipment_ID", 11, 1) == "|", F.expr("substring(Shipment_ID, 12)")),
                "marker": F.lit(False),
            }
        )
        markers = touched.withColumn("marker", F.lit(True))
        attempt = F.concat("batch", F.lit(f"-{token}"))
        rows.unionByName(markers, allowMissingColumns=True).withColumn("attempt", attempt).repartition("attempt").write.mode(
            "append"
        ).partitionBy("attempt").parquet(f"{self.folder}/matched")
        return {day: f"{day}-{token}" for day in days}

    def commit(self, batch: str, attempt: str) -> bool:
        """Make a prepared attempt the batch's result; False if the batch was already committed."""
        return batch not in self.committed() and self._record(batch, attempt)

    def commit_days(self, attempts: dict[str, str], documents: dict[str, int]) -> list[str]:
        """Commit the attempts of `prepare_days` in day order; returns the days committed.

        `documents` tells how many documents each day had.  An attempt takes the
        place of the day's earlier one.
        """
        return [day for day in sorted(attempts) if self._record(day, f"{attempts[day]}__{documents.get(day, 0)}")]

    def apply_rows(self, batch: str, arrived: DataFrame, history: DataFrame) -> bool:
        """Prepare and commit one batch; returns False if it was already committed."""
        if batch in self.committed():
            return False
        return self.commit(batch, self.prepare_rows(batch, arrived, history))

    def apply(self, batch: str, new_documents: DataFrame) -> bool:
        """Merge one batch of wide document rows, keeping the documents in the store.

        Used when the arriving documents are not otherwise kept (a stream):
        they are appended to `documents/` under this attempt, and the
        touched shipments are recomputed from all committed documents plus
        these.  `batch` ids must sort in application order.
        """
        if batch in self.committed():
            return False
        attempt = f"{batch}-{new_token()}"
        previous = self.documents()
        new_docs = new_documents.select("kind", *[c for c, _ in WIDE_COLUMNS])
        new_docs.write.mode("errorifexists").parquet(f"{self.folder}/documents/attempt={attempt}")
        this = self._read("documents", [attempt]).drop("attempt")
        history = this if previous is None else previous.drop("attempt").unionByName(this)
        # The documents and rows of this attempt become visible with its commit entry.
        return self.commit(batch, self.prepare_rows(batch, this, history, attempt))
