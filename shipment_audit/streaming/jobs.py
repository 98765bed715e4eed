"""Daily upserts and the continuous matching stream over the document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_audit import schemas
from shipment_audit.plans.storage import is_folder
from shipment_audit.sources.documents import INVOICE_TABLE, LR_TABLE, POD_TABLE, normalise_document
from shipment_audit.streaming.store import KINDS, MatchedStore, as_wide

_TABLES = {"LR": LR_TABLE, "POD": POD_TABLE, "INVOICE": INVOICE_TABLE}


def arriving_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as wide rows with their arrival time and arrival day."""
    parts = []
    for kind, table in _TABLES.items():
        raw = normalise_document(spark.read.parquet(f"{folder}/{table}.parquet"), KINDS[kind], keep=("received_at",))
        parts.append(as_wide(raw, kind, keep=("received_at",)))
    docs = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return docs.withColumn("day", F.date_format("received_at", "yyyy-MM-dd"))


def stage_arrivals(documents: DataFrame, folder: str) -> DataFrame:
    """Write arriving documents once, one folder per arrival month, and read them back.

    Each daily batch then reads one month folder (filtering its day inside),
    and the history of the touched shipments prunes to the months up to the
    batch.  Landing tables already partitioned by arrival date need no staging.
    """
    month = F.substring("day", 1, 7)
    # Each task writes the months that it reads.  Tables are kept in order of arrival, so those are few without a shuffle.
    documents.withColumn("month", month).write.mode("errorifexists").partitionBy("month").parquet(folder)
    spark = documents.sparkSession
    return spark.read.schema(documents.schema.add("month", "string")).parquet(folder)


def upsert_daily(store: MatchedStore, staged: DataFrame, days: list[str] | None = None) -> list[str]:
    """Apply one batch per calendar day of arrival, in day order; returns days committed.

    `staged` holds wide document rows with a text `day` column (see
    `stage_arrivals`).  The replacement rows of all pending days come from one
    job, which matches each shipment as of each day that touched it.  Commits
    then happen in day order, so readers see the table advance one day at a
    time.

    Calling again after a stop resumes from the first uncommitted day, and a
    repeated day changes nothing.  A day that has gained documents since it was
    applied, as it was not over or some came late, is applied again, and so are
    the days after it, whose shipments may include the late ones.
    """
    # One row for each calendar day.
    documents = {r["day"]: r["count"] for r in staged.groupBy("day").count().collect()}
    seen = store.documents_seen()
    changed = [d for d in (documents if days is None else days) if d not in seen or documents.get(d, 0) > seen[d]]
    if not changed:
        return []
    pending = sorted({*changed, *(d for d in seen if d > min(changed))})
    return store.commit_days(store.prepare_days(pending, staged.drop("received_at", "month")), documents)


def stream_documents(spark: SparkSession, folder: str, store: MatchedStore, checkpoint: str, max_files: int | None = None):
    """Start a stream over the three document tables that keeps `store` current.

    The three tables are read as file streams and unioned into one stream of
    wide document rows; each micro-batch is merged into the store through
    `foreachBatch`, keyed by the micro-batch id, so a replay after a restart
    (Spark re-delivers the last uncommitted micro-batch) is skipped by the
    store's log.  Progress is checkpointed under `checkpoint`.  `max_files`
    limits how many files of a table one micro-batch takes.
    """
    parts = []
    for kind, table in _TABLES.items():
        path = f"{folder}/{table}.parquet"
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if is_folder(spark, path):
            stream = reader.parquet(path)
        else:  # a stream watches folders, so a table in one file is picked by its name
            stream = reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
        parts.append(as_wide(normalise_document(stream, KINDS[kind]), kind))
    docs = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def merge(batch_df: DataFrame, batch_id: int) -> None:
        store.apply(f"{batch_id:012d}", batch_df)

    return (
        docs.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


__all__ = ["arriving_documents", "upsert_daily", "stream_documents", "schemas"]
