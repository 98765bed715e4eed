"""Count the tokens of texts without encoding most of their words.

Most words of a text are vocabulary strings that encode as one token.  Which
strings do is proved once for a vocabulary, before any text is read: each
candidate is cut and merged like a word of a text, and only those that come out
as their own single token are admitted.  In the texts an admitted word counts
as one without being merged; only the other words are.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipment_audit.llm.batches import map_texts
from shipment_audit.llm.subwords import WORDS, SubwordCodec, byte_characters, codec, merge_word, normalize

WHITE = regex.compile(r"\p{White_Space}+")
#: Characters at which `str.split` cuts although they are no white space.
CONTROLS = regex.compile("[\x1c-\x1f]")
#: A worker remembers the counts of up to twice so many words, of at most so many characters.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 150_000, 40
NO_MERGE = 1 << 62


def whole_tokens(vocabulary: SubwordCodec) -> frozenset[str]:
    """The words that `vocabulary` encodes as one token when they stand alone.

    A vocabulary string qualifies if it is the readable text of one word, is
    left unchanged by normalisation and cutting, and merges to its own id.  A
    string may be in the vocabulary and still not qualify, as merges of lower
    rank can lead its characters elsewhere.
    """
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    proved = set()
    for last in set(vocabulary.merged) | set(vocabulary.final):
        string = vocabulary.strings[last].removesuffix(vocabulary.end)
        try:
            word = bytes(map(byte_of.__getitem__, string)).decode("utf-8")
        except (KeyError, UnicodeDecodeError):
            continue
        if WORDS.findall(normalize(word)) == [word] and merged(vocabulary, word) == [last]:
            proved.add(word)
    return frozenset(proved)


def merged(vocabulary: SubwordCodec, word: str) -> list[int]:
    """Token ids of one normalised word."""
    units = word.encode("utf-8")
    symbols = [vocabulary.inner[b] for b in units]
    symbols[-1] = vocabulary.final[units[-1]]
    if len(symbols) > 50:
        return merge_word(symbols, vocabulary.ranks, vocabulary.merged)
    # In a short word, looking through all ranks is quicker than keeping a queue of them.
    rank_of = vocabulary.ranks.get
    ranks = [rank_of(a << 32 | b, NO_MERGE) for a, b in zip(symbols, symbols[1:])]
    while ranks and (lowest := min(ranks)) < NO_MERGE:
        i = ranks.index(lowest)
        symbols[i : i + 2] = [vocabulary.merged[lowest]]
        del ranks[i]
        if i:
            ranks[i - 1] = rank_of(symbols[i - 1] << 32 | symbols[i], NO_MERGE)
        if i < len(ranks):
            ranks[i] = rank_of(symbols[i] << 32 | symbols[i + 1], NO_MERGE)
    return symbols


class TokenCounter:
    """Counts tokens of whole texts, given the words proved to be single tokens."""

    def __init__(self, vocabulary: SubwordCodec, whole: frozenset[str]):
        self.vocabulary, self.whole = vocabulary, whole
        self.recent: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def _merge(self, chunk: str) -> int:
        """Tokens of text without white space that is no single token as it stands."""
        known = self.recent.get(chunk)
        if known is None:
            known = self.older.get(chunk)
            if known is None:
                words = WORDS.findall(normalize(chunk))
                known = len(merged(self.vocabulary, chunk)) if words == [chunk] else sum([1 if w in self.whole else self._merge(w) for w in words])
            if len(chunk) <= REMEMBERED_LENGTH:
                if len(self.recent) >= REMEMBERED_WORDS:
                    self.recent, self.older = {}, self.recent
                self.recent[chunk] = known
        return known

    def count(self, text: str | None) -> int:
        """Number of tokens; a special token's string inside the text counts as one."""
        marks, total = self.vocabulary.marks, 0
        for piece in marks.split(text or "") if marks else [text or ""]:
            if piece in self.vocabulary.special:
                total += 1
            elif piece:
                chunks = [c for c in WHITE.split(piece) if c] if CONTROLS.search(piece) else piece.split()
                rest = [c for c in chunks if c not in self.whole]
                total += len(chunks) - len(rest) + sum(map(self._merge, rest))
        return total


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token count of every whole text under a lower-casing word vocabulary.

    `vocabulary` is a file that every executor can open.  Returns one row for
    each input row: the key, `n_bytes` (UTF-8 length of the text) and
    `n_tokens`.  A null or empty text has 0 of both; repeated rows are counted
    alike; an empty table gives an empty table.
    """
    # About half a megabyte whatever the size of the corpus: it grows with the vocabulary alone.
    proved = docs.sparkSession.sparkContext.broadcast(whole_tokens(codec(vocabulary)))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        if vocabulary not in _counters:
            _counters[vocabulary] = TokenCounter(codec(vocabulary), proved.value)
        counts = [_counters[vocabulary].count(t) for t in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("key"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), size.alias("n_bytes"))
    return map_texts(narrow, count, f"key {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("key", key)
