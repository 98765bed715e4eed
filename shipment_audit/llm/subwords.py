"""Byte-pair encoding of texts into token ids, and decoding back.

A word is a doubly linked list of symbols.  A priority queue holds the merge
rank of every neighbouring pair that the vocabulary can merge; the lowest rank
(leftmost on ties) is merged first, and queue entries whose symbols have
changed since they were pushed are skipped.  Decoding joins the vocabulary
strings of the ids with spaces, as vocabularies without a decoder section ask.
"""

from __future__ import annotations

import heapq
import json
import struct
import unicodedata
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit.llm.batches import map_texts

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: A codec remembers up to twice so many words, of at most so many characters: some 40 MB.
CACHED_WORDS, CACHED_LENGTH = 100_000, 40


def normalize(text: str) -> str:
    """Compose characters and lower each capital by itself (`lower` alone would alter a final sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that are printable in Latin-1 stand for themselves; the others take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def merge_word(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge neighbouring symbol ids by ascending rank until no known pair is left.

    `ranks` maps `first << 32 | second` to the pair's rank, and `merged` a rank
    to the id of the merged symbol.  A queue entry is `rank << 32 | position`.
    """
    last = len(symbols)
    left, right = list(range(-1, last - 1)), list(range(1, last + 1))
    queue = []
    for i in range(last - 1):
        rank = ranks.get(symbols[i] << 32 | symbols[i + 1])
        if rank is not None:
            queue.append(rank << 32 | i)
    heapq.heapify(queue)
    while queue:
        entry = heapq.heappop(queue)
        rank, i = entry >> 32, entry & 0xFFFFFFFF
        j = right[i]
        if symbols[i] < 0 or j == last or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
            continue  # one of the two symbols has been merged since
        symbols[i], symbols[j] = merged[rank], -1
        after, before = right[j], left[i]
        right[i] = after
        if after < last:
            left[after] = i
            rank = ranks.get(symbols[i] << 32 | symbols[after])
            if rank is not None:
                heapq.heappush(queue, rank << 32 | i)
        if before >= 0:
            rank = ranks.get(symbols[before] << 32 | symbols[i])
            if rank is not None:
                heapq.heappush(queue, rank << 32 | before)
    return [s for s in symbols if s >= 0]


class SubwordCodec:
    """Encoder and decoder of one lower-casing word vocabulary (a tokenizers JSON file)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        ids: dict[str, int] = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.strings = {i: s for s, i in (ids | self.special).items()}
        self.marks = regex.compile("(" + "|".join(regex.escape(s) for s in self.special) + ")") if self.special else None
        self.end = model.get("end_of_word_suffix") or ""
        self.inner = [ids[c] for c in byte_characters()]
        self.final = [ids[c + self.end] for c in byte_characters()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        """Encode one normalised word that is not in `known`."""
        found = self.older.get(word)
        if found is None:
            units = word.encode("utf-8")
            symbols = [self.inner[b] for b in units]
            symbols[-1] = self.final[units[-1]]
            ids = merge_word(symbols, self.ranks, self.merged)
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_LENGTH:
            if len(self.known) >= CACHED_WORDS:
                self.known, self.older = {}, self.known
            self.known[word] = found
        return found

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """Token ids as little-endian unsigned 32-bit integers, and the text they decode to."""
        parts: list[bytes] = []
        for piece in self.marks.split(text or "") if self.marks else [text or ""]:
            if piece in self.special:
                parts.append(struct.pack("<I", self.special[piece]))
            elif piece:
                parts += [self.known.get(w) or self._word(w) for w in WORDS.findall(normalize(piece))]
        ids = b"".join(parts)
        return ids, self.decode(struct.unpack(f"<{len(ids) // 4}I", ids))

    def decode(self, ids: Iterable[int]) -> str:
        """The ids' vocabulary strings, special tokens included; unknown ids are left out."""
        return " ".join([self.strings[i] for i in ids if i in self.strings])


_codecs: dict[str, SubwordCodec] = {}


def codec(path: str) -> SubwordCodec:
    """The codec of a vocabulary file, loaded once in each Python process."""
    if path not in _codecs:
        _codecs[path] = SubwordCodec(path)
    return _codecs[path]


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, and decode the ids again.

    `vocabulary` is a file that every executor can open.  Returns one row for
    each input row: the key, `token_ids` (binary, little-endian unsigned
    32-bit integers, the layout of training shards) and `decoded`.  A null or
    empty text has no tokens and decodes to an empty text; repeated rows are
    encoded alike; an empty table gives an empty table.
    """

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [codec(vocabulary).encode(t) for t in batch.column("text").to_pylist()]
        ids, decoded = pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())
        return pa.record_batch({"key": batch.column("key"), "token_ids": ids, "decoded": decoded})

    kind = docs.schema[key].dataType.simpleString()
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_texts(narrow, encode, f"key {kind}, token_ids binary, decoded string").withColumnRenamed("key", key)
