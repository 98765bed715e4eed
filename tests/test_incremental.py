"""Incremental matching ends where the batch match does, whatever the batching."""

import pytest
from pyspark.sql import functions as F

from oracle import compare
from shipment_audit.plans.scoring import measure
from shipment_audit.plans.storage import materialize, new_token, shared_work_folder
from shipment_audit.sources import read_documents
from shipment_audit.streaming.jobs import arriving_documents, stage_arrivals, stream_documents, upsert_daily
from shipment_audit.streaming.store import MATCH_RESULT_COLUMNS, MatchedStore, match_rows


def _batch_match(spark, folder):
    return measure(read_documents(spark, folder)).select(*MATCH_RESULT_COLUMNS).collect()


def test_stream_equals_batch_match(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = f"{shared_work_folder(spark)}/test-stream-{new_token()}"
    store = MatchedStore(spark, f"{root}/store")
    stream_documents(spark, folder, store, f"{root}/checkpoint").awaitTermination()
    assert compare(store.current().collect(), _batch_match(spark, folder)) is None


def test_batches_in_any_grouping_reach_the_same_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = arriving_documents(spark, folder).drop("received_at")
    # Three batches split by a hash of the row, so proofs often arrive before receipts.
    bucket = F.pmod(F.xxhash64(*[c for c in docs.columns if c != "day"]), F.lit(3))
    store = MatchedStore(spark, f"{shared_work_folder(spark)}/test-store-{new_token()}")
    for i, b in enumerate((2, 0, 1)):
        assert store.apply(f"{i:03d}", docs.filter(bucket == b).drop("day"))
    assert not store.apply("000", docs.limit(1).drop("day"))
    assert compare(store.current().collect(), _batch_match(spark, folder)) is None


def test_daily_upsert_is_idempotent_and_resumable(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = f"{shared_work_folder(spark)}/test-upsert-{new_token()}"
    store = MatchedStore(spark, f"{root}/store")
    staged = stage_arrivals(arriving_documents(spark, folder), f"{root}/arrivals")
    days = [r["day"] for r in staged.select("day").distinct().orderBy("day").collect()]
    half = days[: len(days) // 2]
    assert upsert_daily(store, staged, half) == half
    # The state after a day equals the batch match over documents received up to it.
    cutoff = half[-1]
    early = staged.filter(F.col("day") <= cutoff)
    want = match_rows(early.drop("day", "month", "received_at")).collect()
    assert compare(store.current().collect(), want) is None
    # Resume: only the remaining days are applied; a repeat changes nothing.
    assert upsert_daily(store, staged) == days[len(half):]
    assert upsert_daily(store, staged) == []
    assert compare(store.current().collect(), _batch_match(spark, folder)) is None


def test_documents_that_arrive_after_their_day_was_applied(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    arrived = materialize(arriving_documents(spark, folder).where("day < '2024-02-15'"), "test-arrived")
    late = F.second("received_at") % 5 == 0
    # Run within one day: its afternoon and some rows of earlier days are still to come.
    noon = arrived.where(~late & ((F.col("day") < "2024-02-14") | (F.hour("received_at") < 12)))
    store = MatchedStore(spark, f"{shared_work_folder(spark)}/test-late-{new_token()}")
    assert upsert_daily(store, noon)
    assert upsert_daily(store, noon) == []
    assert upsert_daily(store, arrived)
    assert upsert_daily(store, arrived) == []
    want = match_rows(arrived.drop("day", "received_at")).collect()
    assert compare(store.current().collect(), want) is None


def test_stream_reads_folder_tables_and_resumes(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = f"{shared_work_folder(spark)}/test-folders-{new_token()}"
    for table in ("lorry_receipts", "delivery_proofs", "freight_invoices"):
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(3).write.parquet(f"{root}/in/{table}.parquet")
    store = MatchedStore(spark, f"{root}/store")
    stream_documents(spark, f"{root}/in", store, f"{root}/checkpoint", max_files=2).awaitTermination()
    assert compare(store.current().collect(), _batch_match(spark, folder)) is None
    # Proofs that arrive after a stop are taken from the same checkpoint on.
    late = spark.read.parquet(f"{folder}/delivery_proofs.parquet").limit(5)
    late.write.mode("append").parquet(f"{root}/in/delivery_proofs.parquet")
    stream_documents(spark, f"{root}/in", store, f"{root}/checkpoint").awaitTermination()
    assert compare(store.current().collect(), _batch_match(spark, f"{root}/in")) is None
