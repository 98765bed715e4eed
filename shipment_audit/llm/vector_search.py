"""Exact nearest vectors by inner product, from an index of pivots and distances.

Every vector belongs to its nearest pivot and is kept by its distance from it.
A query looks at the vectors around its own distance from the pivot first,
then at wider and wider rings, and stops where the triangle inequality rules out
a better score.  An added coordinate gives all vectors the same length, so
that the largest inner product is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipment_audit.llm.batches import share_package
from shipment_audit.plans.storage import materialize

PIVOTS = 64
SHARD_VECTORS = 4096
#: Queries that visit one shard are dealt into blocks of about this many.
BLOCK_QUERIES = 4096
RING_VECTORS = 256


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def best_in_shard(queries: dict[str, np.ndarray], vectors: dict[str, np.ndarray], k: int, radius: float) -> Iterator[tuple[int, int, float]]:
    """The k best (query, vector, score) of one shard, expanding rings around each query's distance.

    `queries` holds id, vector, distance (from the shard's pivot) and least
    (the lowest score worth finding); `vectors` holds id, vector and distance.
    """
    order = np.argsort(vectors["distance"], kind="stable")
    ids, table, distance = vectors["id"][order], vectors["vector"][order], vectors["distance"][order]
    starts = np.arange(0, len(ids), RING_VECTORS)
    inner, outer = distance[starts], distance[np.minimum(starts + RING_VECTORS, len(ids)) - 1]
    away = queries["distance"][:, None]
    gap = np.maximum(np.maximum(inner - away, away - outer), 0)
    length = (queries["vector"] ** 2).sum(1)
    # |q - x|^2 = |q|^2 + radius^2 - 2 q x; the factor keeps rounding from hiding a tie.
    limit = (length[:, None] + radius**2 - (gap * (1 - 1e-9)) ** 2) / 2 + 1e-6 * (1 + length[:, None] + radius**2)
    nearest = np.argsort(gap, axis=1, kind="stable")
    scores = np.full((len(away), k), -np.inf)
    found = np.full((len(away), k), np.iinfo(np.int64).max)
    active = np.arange(len(away))
    for step in range(len(starts)):
        ring = nearest[active, step]
        going = limit[active, ring] >= np.maximum(scores[active, -1], queries["least"][active])
        active, ring = active[going], ring[going]
        if not len(active):
            break
        for one in np.unique(ring):
            asking, part = active[ring == one], slice(starts[one], starts[one] + RING_VECTORS)
            new = queries["vector"][asking] @ table[part].T
            new[queries["id"][asking][:, None] == ids[part][None, :]] = -np.inf
            both = np.concatenate([scores[asking], new], axis=1)
            names = np.concatenate([found[asking], np.broadcast_to(ids[part], new.shape)], axis=1)
            top = np.lexsort((names, -both))[:, :k]
            scores[asking], found[asking] = np.take_along_axis(both, top, 1), np.take_along_axis(names, top, 1)
    for i, j in zip(*np.nonzero(np.isfinite(scores))):
        yield int(queries["id"][i]), int(found[i, j]), float(scores[i, j])


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for each query vector, itself excluded.

    `vectors` has vec_id and vector (array<double>); `is_query` is a condition
    on vec_id.  Returns query_id, rank from 1, vec_id and score; ties go to the
    smaller vec_id.  Rows with a null id or an empty or null vector, or with a
    null or non-finite component, take no part.  All vectors have one length.
    Of rows that repeat a vec_id, each counts as a candidate.

    Pivots are the first `PIVOTS` vectors by a hash of their id.  A pivot's
    vectors are dealt into shards of about `SHARD_VECTORS`, so copies of one
    vector do not gather.  Queries first visit one shard of their own pivot,
    which gives them a score to beat, and then only pivots that may beat it.
    Where many queries visit a shard, its vectors are repeated for each block of
    `BLOCK_QUERIES`, so no task holds all queries.
    """
    share_package(vectors.sparkSession)
    whole = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if not chosen.num_rows:
        return empty
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    radius = float(np.sqrt(usable.agg(F.max(squares)).first()[0]))
    pivots = np.unique(_matrix(chosen["vector"]), axis=0)

    def lift(table: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(radius**2 - (table**2).sum(1), 0))

    raised = lift(pivots)

    def distances(table: np.ndarray, height: np.ndarray | float) -> np.ndarray:
        flat = (table**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * table @ pivots.T
        return np.sqrt(np.maximum(flat + (np.reshape(height, (-1, 1)) - raised[None, :]) ** 2, 0))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                table = _matrix(batch.column("vector"))
                away = distances(table, lift(table))
                pivot = away.argmin(1)
                columns = [batch.column("vec_id"), batch.column("vector"), pa.array(pivot, pa.int32()), pa.array(away[np.arange(len(pivot)), pivot])]
                yield pa.record_batch(columns, ["vec_id", "vector", "pivot", "distance"])

    keyed = materialize(usable.mapInArrow(index, "vec_id bigint, vector array<double>, pivot int, distance double"), "vector-index")
    rings = keyed.groupBy("pivot").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"), F.min("distance"), F.max("distance")).collect()  # at most PIVOTS rows
    shard_of = F.element_at(F.create_map(*(F.lit(x) for r in rings for x in (r[0], r[1]))), F.col("pivot"))
    sharded = keyed.withColumn("shard", F.pmod(F.xxhash64("vec_id"), shard_of).cast("int"))

    def visits(first: bool):
        """Send queries to the shard they begin with, or to all others that may hold a better score."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                table, least = _matrix(batch.column("vector")), batch.column("least").to_numpy()
                away = distances(table, 0.0)
                home, length, rows = batch.column("pivot").to_numpy(), (table**2).sum(1), []
                for pivot, count, low, high in rings:
                    gap = np.maximum(np.maximum(low - away[:, pivot], away[:, pivot] - high), 0) * (1 - 1e-9)
                    open_ = (length + radius**2 - gap**2) / 2 + 1e-6 * (1 + length + radius**2) >= least
                    for shard in range(count):
                        begins = (home == pivot) & (shard == 0)
                        rows += [(i, pivot, shard, away[i, pivot]) for i in np.flatnonzero(begins if first else open_ & ~begins)]
                taken = batch.select(["vec_id", "vector", "least"]).take(pa.array([r[0] for r in rows], pa.int64()))
                extra = [pa.array([r[i] for r in rows], kind) for i, kind in ((1, pa.int32()), (2, pa.int32()), (3, pa.float64()))]
                yield pa.record_batch([*taken.columns, *extra], ["vec_id", "vector", "least", "pivot", "shard", "distance"])

        return run

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        if asked.num_rows and held.num_rows:
            sides = [{"id": t["vec_id"].to_numpy(), "vector": _matrix(t["vector"]), "distance": t["distance"].to_numpy()} for t in (asked, held)]
            rows = list(best_in_shard(sides[0] | {"least": asked["least"].to_numpy()}, sides[1], k, radius))
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    def answers(queries: DataFrame, first: bool) -> DataFrame:
        sent = queries.mapInArrow(visits(first), "vec_id bigint, vector array<double>, least double, pivot int, shard int, distance double")
        visited = sent.groupBy("pivot", "shard").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
        visited, place = materialize(visited, "shard-visits"), ["pivot", "shard"]
        asked = sent.join(visited, place).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks")
        each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        held = sharded.join(visited.select(*place, each), place)
        return asked.groupBy(*place, "block").cogroup(held.groupBy(*place, "block")).applyInArrow(search, "query_id bigint, vec_id bigint, score double")

    queries = keyed.where(is_query).select("vec_id", "vector", "pivot")
    begun = materialize(answers(queries.withColumn("least", F.lit(float("-inf"))), True), "vector-answers")
    beaten = begun.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    waiting = queries.join(beaten, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = begun.union(answers(waiting, False)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
