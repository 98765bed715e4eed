"""Group near-duplicate texts by the overlap of their word shingles.

Texts are compared by the Jaccard similarity of their sets of shingles (runs
of neighbouring words).  Texts with equal sets are collapsed first.  The rest
get a similarity sketch whose bands point to likely partners, and every link
is confirmed on the full sets.

The sketch fills its coordinates by rounds of hashing: in each round every
shingle falls into one random coordinate, which keeps its smallest value, and
later rounds only fill what is still empty.  After as many rounds as there are
coordinates, each further round fills one given coordinate from all shingles,
so none stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit.llm.batches import map_texts, share_package, slices
from shipment_audit.llm.components import connected_components
from shipment_audit.plans.storage import materialize

#: 32 bands of 4 coordinates miss a pair of similarity 0.8 once in 20 million.
BANDS, ROWS = 32, 4
COORDINATES = BANDS * ROWS
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(text: str | None, words: int) -> set[bytes]:
    """Distinct runs of `words` words; a shorter text is one run, an empty one has none.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(found) < words:
        return {b" ".join(found)} if found else set()
    return set(map(b" ".join, zip(*(found[i:] for i in range(words)))))


def hashed(members: set[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, members), np.uint64, len(members))


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SEEDS = _mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sketch(members: np.ndarray) -> np.ndarray:
    """Similarity sketch of a non-empty set of hashes: the share of equal coordinates estimates similarity."""
    filled = np.full(COORDINATES, EMPTY)
    together = max(1, 512 // len(members))  # rounds that are worth one step
    start = 0
    while start < 2 * COORDINATES and (filled == EMPTY).any():
        rounds = np.arange(start, min(start + together, 2 * COORDINATES))
        drawn = _mix(members[None, :] ^ SEEDS[rounds][:, None])
        places = np.where(rounds[:, None] < COORDINATES, drawn % np.uint64(COORDINATES), (rounds[:, None] - COORDINATES).astype(np.uint64))
        values = rounds[:, None].astype(np.uint64) << np.uint64(48) | drawn >> np.uint64(16)
        np.minimum.at(filled, places.ravel().astype(np.intp), values.ravel())
        start += together
    return filled


def band_keys(filled: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; texts that share a key are candidates."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in filled.reshape(BANDS, ROWS).T:
        keys = _mix(keys ^ row)
    return keys.view(np.int64)


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, digest (equal for equal sets) and band keys of every text (both null without words)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, keys = [], [], []
        for text in batch.column("text").to_pylist():
            members = np.sort(hashed(shingles(text, words)))
            sizes.append(len(members))
            digests.append(xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None)
            keys.append(band_keys(sketch(members)) if len(members) else None)
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_shingles bigint, digest binary, keys array<bigint>")


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose full shingle sets overlap by at least `percent` of their union."""
    share_package(pairs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, set()
        for batch in slices(batches, "text_b"):
            kept = []
            for a, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b"))):
                if a != last:
                    last, left = a, shingles(text_a, words)
                right = shingles(text_b, words)
                both = len(left & right)
                kept.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    kind = pairs.schema["a"].dataType.simpleString()
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def link_block(ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Compare all sets of one block; a link from each id to the first one that it reaches in the block."""
    members, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(members)
    members, owners = members[order], owners[order]
    starts = np.flatnonzero(np.append(True, members[1:] != members[:-1]))
    holders = np.diff(np.append(starts, len(members)))
    both = np.zeros((len(sets), len(sets)), np.float32)
    for count in range(2, 17):  # shingles that few texts share: add up the pairs
        group = owners[starts[holders == count][:, None] + np.arange(count)]
        if len(group):
            pairs = group[:, :, None] * len(sets) + group[:, None, :]
            both += np.bincount(pairs.ravel(), minlength=both.size).reshape(both.shape)
    common = np.flatnonzero(holders > 16)
    for first in range(0, len(common), 4096):  # the others: multiply their table of texts with itself
        part = common[first : first + 4096]
        columns = np.repeat(np.arange(len(part)), holders[part])
        rows = np.concatenate([owners[starts[c] : starts[c] + holders[c]] for c in part])
        table = np.zeros((len(sets), len(part)), np.float32)
        table[rows, columns] = 1
        both += table @ table.T
    sizes = np.array([len(s) for s in sets], np.float64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        nearer = np.where(linked, first[None, :], len(sets)).min(1)
        if (nearer == first).all():
            return [(ids[i], ids[f]) for i, f in enumerate(first) if i != f]
        first = nearer


def confirm_blocks(buckets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within buckets (key, id, size), each compared as a whole.

    A large bucket is dealt into parts of about a thousand texts or a million
    shingles, and each two parts meet in a block of their own.  Blocks return
    no more links than they have texts.
    """
    share_package(buckets.sparkSession)
    parts = buckets.groupBy("key").agg(F.ceil(F.greatest(F.count("*") / 1000, F.sum("size") / 1_000_000)).alias("parts"))
    dealt = buckets.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    blocks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = blocks.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), F.col("id").alias("doc_id"))
    kind = buckets.schema["id"].dataType.simpleString()

    def run(block: pa.Table) -> pa.Table:
        sets = [hashed(shingles(t, words)) for t in block["text"].to_pylist()]
        links = link_block(block["doc_id"].to_pylist(), sets, percent)
        return pa.table([pa.array([x[i] for x in links], block.schema.field("doc_id").type) for i in (0, 1)], ["a", "b"])

    # Blocks are small but take long, so Spark must not merge their partitions by size.
    partitions = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = blocks.join(texts, "doc_id").repartition(partitions, "key", "low", "high")
    return spread.groupBy("key", "low", "high").applyInArrow(run, f"a {kind}, b {kind}").distinct()


def group_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Find the group of near-duplicates that each text belongs to.

    Two texts are linked if their shingle sets overlap by at least `percent`
    of their union.  Returns doc_id, n_shingles and component_id, the smallest
    doc_id that a text reaches over links: one row for each input row.  A text
    without words is linked with nothing.  Rows that share a doc_id count as
    one document.  Rows without a doc_id keep a null component.

    Large groups never meet in all pairs.  Each band's bucket is first
    compared with one of its members, the hub.  Buckets that the links found so
    far do not join into one component are then compared as a whole, in blocks.
    Texts with equal sets are compared once.
    """
    sketched = materialize(sketch_documents(docs, words), "sketches")
    alike = sketched.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("size"), F.first("keys").alias("keys")
    )
    classes = materialize(alike, "shingle-classes")
    members = classes.select(F.explode("keys").alias("key"), F.col("first_id").alias("id"), "size")
    # The least hash is the hub, so that one text is the hub of most buckets it lies in.
    hubs = members.groupBy("key").agg(F.min(F.struct(F.xxhash64("id").alias("order"), "id", "size")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    buckets = materialize(members.join(hubs.select("key", F.col("hub.id").alias("hub"), F.col("hub.size").alias("hub_size")), "key"), "buckets")

    involved = buckets.select(F.col("id").alias("doc_id")).distinct()
    texts = materialize(docs.select("doc_id", "text").join(involved, "doc_id"), "candidate-texts")
    close = f"100 * least(size, {{0}}) >= {percent} * greatest(size, {{0}})"  # else too few shingles to share
    first = buckets.where("id <> hub").where(close.format("hub_size")).select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(confirm(first, texts, words, percent), "confirmed-links")
    roots = connected_components(links)

    placed = buckets.join(roots.select(F.col("node").alias("id"), "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    apart = placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most").select("key")
    more = materialize(confirm_blocks(buckets.join(apart, "key").select("key", "id", "size"), texts, words, percent), "confirmed-links")
    if not more.isEmpty():
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    named = classes.select("digest", "first_id").join(roots.select(F.col("node").alias("first_id"), "root"), "first_id", "left")
    named = named.select(F.col("digest").alias("known"), F.coalesce("root", "first_id").alias("component"))
    found = sketched.join(named, F.col("digest") == F.col("known"), "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one text of each group of near-duplicates: the one with the smallest doc_id.

    Rows without a doc_id stay.  Of repeated rows with one doc_id, one stays.
    """
    groups = materialize(group_documents(docs, words, percent), "near-duplicate-groups")
    rows = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("first"))
    dropped = materialize(rows.where("doc_id <> first").select("doc_id"), "dropped-documents")
    repeated = materialize(rows.where("doc_id = first and n > 1").select("doc_id"), "repeated-documents")
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    once = left.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.union(left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
