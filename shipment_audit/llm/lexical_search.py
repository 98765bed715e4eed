"""Rank all documents for each query text by the weighted words they share.

Documents are read once into a table of how often each holds the queries'
terms.  This table is searched in blocks of documents.  For a block the lists
of all terms are laid out with the largest impact of each, and for pairs of
frequent terms that queries share, the list of documents holding both with the
largest impact that the two reach together.  A query's terms are then taken
from the one with the highest bound downwards, only until no document without
them can enter the query's ranking.  Bounding frequent terms by their pairs
instead of one by one shows this sooner, as the documents where both terms peak
are seldom the same.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shipment_audit.llm.batches import map_texts, share_package
from shipment_audit.plans.storage import materialize

#: Queries searched at once: so many at most, of so many characters together unless a single one is longer.
BLOCK_QUERIES, BLOCK_CHARACTERS = 1000, 1 << 20

#: Letters A-Z to lower case; all of ASCII but letters and digits to spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of anything beyond ASCII, with only A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class PostingBlock:
    """The term lists of some documents, with the bounds that a search needs.

    `counts` holds (document, term, occurrences) as three arrays, sorted by
    document; `lengths` is each document's number of terms.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray, counts: tuple[np.ndarray, np.ndarray, np.ndarray], weights: np.ndarray, mean: tuple[int, int]):
        self.keys = keys
        places, ids, tf = counts
        documents, words = mean
        m = 75 + 25 * lengths * documents // words
        impacts = weights[ids] * (1_000_000_000 * tf // (1000 * tf + 12 * m[places]))
        order = np.argsort(ids, kind="stable")
        ends = np.searchsorted(ids[order], np.arange(len(weights) + 1))
        places, impacts = places[order], impacts[order]
        self.places = [places[a:b] for a, b in zip(ends, ends[1:])]
        self.impacts = [impacts[a:b] for a, b in zip(ends, ends[1:])]
        self.highest = [int(x.max()) if len(x) else 0 for x in self.impacts]
        self.pairs: dict[tuple[int, int], int] = {}

    def add_pairs(self, pairs: set[tuple[int, int]]) -> None:
        """Intersect the lists of each pair and keep the largest impact that both terms reach together."""
        row = np.zeros(len(self.keys), np.int64)
        loaded = None
        for a, b in sorted(pairs):
            if a != loaded:
                row[:] = 0
                row[self.places[a]] = self.impacts[a]
                loaded = a
            first = row[self.places[b]]
            both = (first + self.impacts[b])[first > 0]
            self.pairs[a, b] = int(both.max()) if len(both) else 0

    def pair_bound(self, a: int, b: int, times_a: int, times_b: int) -> int:
        """The most that two terms can add to one document's score, for a query that repeats them so often."""
        alone = max(times_a * self.highest[a], times_b * self.highest[b])
        if not self.pairs[a, b]:
            return alone
        shared = min(times_a, times_b)
        together = shared * self.pairs[a, b] + (times_a - shared) * self.highest[a] + (times_b - shared) * self.highest[b]
        return max(alone, together)

    def search(self, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the `k` best with a score of at least `least`: places and scores."""
        units = []
        for unit in query.units:
            members = [(t, query.times[t]) for t in unit if self.highest[t]]
            if len(members) == 2:
                (a, x), (b, y) = members
                units.append((self.pair_bound(a, b, x, y), members))
            elif members:
                units.append((members[0][1] * self.highest[members[0][0]], members))
        units.sort(key=lambda u: u[0])
        # Documents that hold terms of the first units only stay below `least`.
        slack = skipped = 0
        while skipped < len(units) and slack + units[skipped][0] < least:
            slack += units[skipped][0]
            skipped += 1
        scores = np.zeros(len(self.keys), np.int64)
        for _, members in units[skipped:]:
            for term, times in members:
                scores[self.places[term]] += times * self.impacts[term]
        found = np.flatnonzero(scores)
        totals = scores[found]
        for bound, members in reversed(units[:skipped]):
            can = totals + slack >= least
            found, totals = found[can], totals[can]
            if not len(found):
                break
            slack -= bound
            for term, times in members:
                places = self.places[term]
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                totals = totals + np.where(places[at] == found, times * self.impacts[term][at], 0)
        can = totals >= least
        return best(self.keys, found[can], totals[can], k)


def best(keys: np.ndarray, places: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` highest scores, equal ones by ascending key."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        places, scores = places[enough], scores[enough]
    order = np.lexsort((keys[places], -scores))[:k]
    return places[order], scores[order]


class Query:
    """A query's terms by number, each with its repeats, and neighbours in frequency as pairs."""

    def __init__(self, words: Counter[int], weights: np.ndarray):
        self.times = {t: n for t, n in words.items() if weights[t] > 0}
        # Frequent terms recur in many queries, so starting from them lets queries share pairs.
        order = sorted(self.times, key=lambda t: (weights[t], t))
        self.units = [tuple(sorted(order[i : i + 2])) for i in range(0, len(order), 2)]


def read_queries(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Distinct queries that have terms, in blocks of bounded size; the driver never holds more than one."""
    block, held = [], 0
    for row in queries.select(key, text).dropna(subset=[text]).distinct().toLocalIterator():
        words = terms(row[text])
        if block and (len(block) == BLOCK_QUERIES or held + len(row[text]) > BLOCK_CHARACTERS):
            yield block
            block, held = [], 0
        if words:
            block.append((row[key], words))
            held += len(row[text])
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Each document's number of terms, and how often it holds those of the vocabulary, by their numbers."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, ids, counts = [], [], []
        for value in batch.column("text").to_pylist():
            words = terms(value)
            tf = Counter(words)
            known = sorted((vocabulary[w], tf[w]) for w in tf.keys() & vocabulary.keys())
            lengths.append(len(words))
            ids.append([i for i, _ in known])
            counts.append([n for _, n in known])
        columns = [pa.array(lengths, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
        return pa.record_batch([batch.column("key"), *columns], ["key", "length", "ids", "counts"])

    narrow = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return map_texts(narrow, count, "key bigint, length bigint, ids array<int>, counts array<bigint>")


#: Stands for a missing document id, so that such rows come last among equal scores.
NO_KEY = np.iinfo(np.int64).max


def search_counted(counted: DataFrame, block: list[tuple[object, Counter[int]]], kind: DataType, weights: np.ndarray, mean: tuple[int, int], k: int) -> DataFrame:
    """The `k` best documents for each query among those that one task reads."""
    queries = [Query(words, weights) for _, words in block]
    pairs = {u for q in queries for u in q.units if len(u) == 2}
    item_type = to_arrow_type(kind)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            ids, counts = batch.column("ids"), batch.column("counts")
            places = np.repeat(np.arange(len(batch)), np.diff(ids.offsets.to_numpy()))
            keys = batch.column("key").fill_null(NO_KEY).to_numpy()
            flat = places, ids.flatten().to_numpy(), counts.flatten().to_numpy()
            lists = PostingBlock(keys, batch.column("length").to_numpy(), flat, weights, mean)
            lists.add_pairs(pairs)
            for q, query in enumerate(queries):
                known_keys, known = held[q]
                found, scores = lists.search(query, k, int(known[-1]) if len(known) == k else 1)
                if len(found):
                    all_keys, all_scores = np.concatenate([known_keys, keys[found]]), np.concatenate([known, scores])
                    top, top_scores = best(all_keys, np.arange(len(all_keys)), all_scores, k)
                    held[q] = all_keys[top], top_scores
        for q, (keys, scores) in enumerate(held):
            if len(keys):
                names = pa.array([block[q][0]] * len(keys), item_type)
                doc_ids = pa.array(keys, pa.int64(), mask=keys == NO_KEY)
                yield pa.record_batch([pa.array([q] * len(keys), pa.int32()), names, doc_ids, pa.array(scores)], ["query", "item", "doc_id", "score"])

    share_package(counted.sparkSession)
    return counted.mapInArrow(search, f"query int, item {kind.simpleString()}, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "item_id", text: str = "text") -> DataFrame:
    """The `k` documents that score highest for each query, by whole texts.

    `docs` has an integer `doc_id` and `text`; `queries` has the columns `key`
    and `text`.  A term found in df of N documents weighs
    floor(1000 ln((2 N + 2) / (2 df + 1))).  A document's score adds up, for
    each term of the query and each of its repeats, weight times
    tf / (tf + 0.012 m) in millionths, where tf counts the term in the document
    and m is its length in percent of the mean, drawn to 100 by three quarters.

    Returns `key`, `rank` from 1, `doc_id` and `score`; equal scores rank by
    `doc_id`, missing ones last.  Queries and documents without terms, and
    documents with score 0, are in no ranking.  Repeated documents rank one
    after the other; a repeated query is ranked once, but several texts under
    one `key` are queries of their own.  An empty table gives no rows.
    """
    kind = queries.schema[key].dataType.simpleString()
    rankings = []
    for block in read_queries(queries, key, text):
        vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in block for w in words}))}
        counted = materialize(count_terms(docs, vocabulary, "doc_id", "text"), "term-counts")
        documents, words = counted.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        if not documents:
            break
        # One row for each term of the queries, whatever the number of documents.
        holders = dict(counted.select(F.explode("ids").alias("id")).groupBy("id").count().collect())
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))]
        numbered = [(name, Counter(vocabulary[w] for w in found)) for name, found in block]
        found = materialize(search_counted(counted, numbered, queries.schema[key].dataType, np.array(weights, np.int64), (documents, words), k), "term-matches")
        # Spark keeps each task's k best before they meet, so a query's window stays small.
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        rankings.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("item").alias(key), "rank", "doc_id", "score"))
    if not rankings:
        return docs.sparkSession.createDataFrame([], f"`{key}` {kind}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionAll, rankings)
