"""Remove passages that occur more than once, by exact comparison of bytes.

A byte is removed if a string of `length` bytes that covers it also starts
somewhere else in the collection.  To find such strings without moving every
one of them, each window of `length` bytes names an anchor: the run of
`ANCHOR` bytes inside it whose hash is smallest.  Equal windows name equal
anchors, and neighbouring windows mostly share one, so a text is cut into a few
segments of windows with a common anchor.  Segments whose anchor occurs once
hold nothing repeated.  Segments that occur twice as a whole are repeated
throughout; only what is left is compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit.llm.batches import share_package, slices
from shipment_audit.plans.storage import materialize

ANCHOR = 80
#: Longer texts are hashed in parts of this many window starts.
PART = 1 << 20
PLACE = np.uint64((1 << 22) - 1)
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, size: int) -> np.ndarray:
    found = np.full(size, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


class RollingHash:
    """Hashes of any run of bytes of a text, from sums of its first bytes (modulo 2^64)."""

    up = _powers(BASE, PART + 4096)
    down = _powers(pow(BASE, -1, 1 << 64), PART + 4096)

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[: len(data)], out=self.sums[1:])

    def runs(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.down[: len(self.sums)][starts])


def parts(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """A text's parts and where they begin; every window lies in exactly one of them."""
    for start in range(0, len(data) - length + 1, PART):
        yield start, data[start : start + PART + length - 1]


def segments(text: bytes, length: int) -> list[np.ndarray]:
    """Segments of a text: anchor hash, hash of the whole segment, first and last window start."""
    data, found = np.frombuffer(text, np.uint8), [np.empty((4, 0), np.int64)]
    for offset, part in parts(data, length):
        hashes = RollingHash(part)
        grams = hashes.runs(slice(0, len(part) - ANCHOR + 1), slice(ANCHOR, None))
        keys = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64)
        # Minimum of each run of `width` keys, from minima towards both ends of fixed blocks.
        width, windows = length - ANCHOR + 1, len(part) - length + 1
        blocks = np.full(-(-len(keys) // width) * width, ~np.uint64(0))
        blocks[: len(keys)] = keys
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchors = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        last = np.append(first[1:], windows) - 1
        whole = _mix(hashes.runs(first, last + length) + (anchors[first] - first).astype(np.uint64))
        found.append(np.stack([grams[anchors[first]].view(np.int64), whole.view(np.int64), first + offset, last + offset]))
    return np.concatenate(found, axis=1)


SEGMENTS = "key bigint, anchor bigint, whole bigint, first int, last int"


def _segment_rows(keyed: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [segments(t, length) for t in batch.column("text").to_pylist()]
            keys = np.repeat(batch.column("key").to_numpy(), [f.shape[1] for f in found])
            anchor, whole, first, last = np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)
            columns = [keys, anchor, whole, first.astype(np.int32), last.astype(np.int32)]
            yield pa.record_batch([pa.array(c) for c in columns], ["key", "anchor", "whole", "first", "last"])

    return keyed.mapInArrow(run, SEGMENTS)


def _window_rows(wanted: DataFrame, keyed: DataFrame, length: int) -> DataFrame:
    """Hashes of all windows of the wanted segments; each group of equal anchors is dealt into slices by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for key, text, asked in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "asked"))):
                data = np.frombuffer(text, np.uint8)
                for offset, part in parts(data, length):
                    hashes = RollingHash(part)
                    for one in asked:
                        if not offset <= one["first"] < offset + PART:
                            continue
                        starts = np.arange(one["first"], one["last"] + 1) - offset
                        windows = hashes.runs(starts, starts + length)
                        dealt = windows % np.uint64(one["slices"])
                        for number in np.unique(dealt):
                            mine = dealt == number
                            rows.append((one["anchor"], int(number), key, windows[mine].tobytes(), (starts[mine] + offset).astype(np.int32).tobytes()))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch(columns, ["anchor", "slice", "key", "windows", "starts"])

    asked = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last", "slices")).alias("asked"))
    return keyed.join(asked, "key").dropDuplicates(["key"]).select("key", "text", "asked").mapInArrow(run, "anchor bigint, slice int, key bigint, windows binary, starts binary")


def _equal_windows(block: pa.Table, length: int) -> pa.Table:
    """Spans of the windows that occur at least twice in a slice of equal anchors."""
    windows = [np.frombuffer(w, np.uint64) for w in block["windows"].to_pylist()]
    starts = np.concatenate([np.frombuffer(s, np.int32) for s in block["starts"].to_pylist()]).astype(np.int64)
    keys = np.repeat(block["key"].to_numpy(), [len(w) for w in windows])
    _, kind, count = np.unique(np.concatenate(windows), return_inverse=True, return_counts=True)
    twice = count[kind] > 1
    keys, starts = keys[twice], starts[twice]
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    fresh = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + 1))[: len(keys)])
    ends = starts[np.append(fresh[1:], len(keys)) - 1] + length if len(keys) else starts
    return pa.table({"key": keys[fresh], "start": starts[fresh].astype(np.int32), "end": ends.astype(np.int32)})


def repeated_spans(keyed: DataFrame, length: int) -> DataFrame:
    """Spans (key, start, end) that repeated strings of `length` bytes cover; spans may overlap.

    `keyed` has the columns key and text (binary).
    """
    share_package(keyed.sparkSession)
    cut = materialize(_segment_rows(keyed, length), "segments")
    # Written first, so that the join is free to split the rows of a frequent anchor.
    anchors = materialize(cut.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    shared = materialize(cut.join(anchors, "anchor"), "shared-segments")
    kinds = shared.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("one"))
    kinds = materialize(kinds, "segment-kinds")
    full = shared.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"])
    full = full.select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(mixed, "anchor").select("anchor", "one.*", F.ceil(F.col("kinds") / 2000).cast("int").alias("slices"))
    windows = _window_rows(wanted, keyed, length)
    partly = windows.groupBy("anchor", "slice").applyInArrow(lambda block: _equal_windows(block, length), "key bigint, start int, end int")
    return full.union(partly)


def cut_spans(text: bytes, spans: list) -> tuple[bytes, int]:
    """The text without its spans, and how many separate runs were removed."""
    kept, runs, done = [], 0, -1
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > done:
            kept.append(text[max(done, 0) : start])
            runs += 1
        done = max(done, end)
    return b"".join(kept) + text[max(done, 0) :], runs


def remove_repeated_passages(docs: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts elsewhere.

    Texts count as UTF-8 bytes, and strings are judged on the input, so all
    copies of a passage go.  Returns doc_id, n_bytes, n_spans (separate runs
    removed) and `kept` (binary), one row for each input row.  A cut may fall
    inside a character; with `whole_characters` the rest of it goes too.  A null text counts as empty; texts shorter than
    `length` stay whole; repeated rows are copies of each other.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = materialize(repeated_spans(keyed.select("key", "text"), length), "repeated-spans")
    listed = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            cut = [cut_spans(t, s) for t, s in zip(texts, batch.column("spans").to_pylist())]
            if whole_characters:
                cut = [(kept.decode("utf-8", "ignore").encode("utf-8"), runs) for kept, runs in cut]
            columns = [pa.array([len(t) for t in texts], pa.int64()), pa.array([c[1] for c in cut], pa.int64()), pa.array([c[0] for c in cut], pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = keyed.join(listed, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_spans bigint, kept binary")
