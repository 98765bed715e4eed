"""Operators that compare the texts of a collection, against brute force on small rows."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipment_audit.llm import mixing, near_duplicates, pitman_yor, repeated_passages, vector_search


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages, and null, empty and very short ones."""
    random.seed(3)
    words = ["".join(random.choices("abcdeé", k=random.randint(1, 7))) for _ in range(400)]
    found = [" ".join(random.choices(words, k=random.randint(5, 200))) for _ in range(60)]
    for i in range(60):
        changed = found[i % 12].split()
        for _ in range(i % 7):
            changed[random.randrange(len(changed))] = random.choice(words)
        found.append(" ".join(changed))
    passage = " ".join(random.choices(words, k=80))
    found += [f"{random.choice(words)} {passage} {random.choice(words)}" for _ in range(3)]
    return [*found, None, "", "one", "one", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicate_groups(docs, texts, words):
    sets = [near_duplicates.shingles(t, words) for t in texts]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_documents(docs, words).collect()}
    assert found == {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_sketch_estimates_similarity():
    random_sets = np.random.default_rng(4).integers(0, 1 << 63, 1500, np.uint64)
    share = (near_duplicates.sketch(random_sets[:1000]) == near_duplicates.sketch(random_sets[200:1200])).mean()
    assert abs(share - 2 / 3) < 0.15
    assert (near_duplicates.sketch(random_sets[:1]) != near_duplicates.EMPTY).all()


def test_repeated_passages(docs, texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        text = data[row.doc_id]
        covered = {k for i in range(len(text) - 199) if counts[text[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert row.kept == bytes(b for k, b in enumerate(text) if k not in covered)
        assert row.n_spans == sum(k - 1 not in covered for k in covered)


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == len(texts)
    assert rows and sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.05)
    assert max(r.copies for r in rows) <= 3
    assert sorted(rows) == sorted(mixing.mix_documents(docs.repartition(5)).collect())


def test_mix_passes_over_texts_that_do_not_fit(spark):
    # Made-up sources: one very long text among short ones, and rows that repeat one text.
    rows = [(0, "w " * 20_000, "a")] + [(i, "w " * 300, "a") for i in range(1, 201)]
    rows += [(1000, "w " * 50, "b")] * 400 + [(i, "w " * 100, "c") for i in range(2000, 2100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for seed in range(3):
        mix = mixing.mix_documents(docs, weights=(1, 2, 12), seed=seed).collect()
        assert len(mix) == len(rows)
        for source, size in (("a", 300), ("b", 50), ("c", 100)):
            own = [r for r in mix if r.source == source]
            assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= size


def test_language_model(docs, texts):
    tokens = [pitman_yor.words_of(t) for t in texts]
    known = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    n, v = sum(known.values()), len(known)
    rows = pitman_yor.score_documents(docs, docs.doc_id % 4 == 0).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in known for w in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((known[w] + 1) / (n + v + 1)) for w in own))


def test_language_model_beats_add_one_on_held_out_texts(spark):
    random.seed(6)
    # Made-up words whose frequency falls with their rank, as in natural texts.
    words = ["".join(random.choices("abcdefgh", k=random.randint(1, 8))) for _ in range(3000)]
    shares = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, " ".join(random.choices(words, shares, k=60))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    held = pitman_yor.score_documents(docs, docs.doc_id % 4 == 0).where("held_out").collect()
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_learns_which_word_follows(spark):
    random.seed(8)
    # Made-up texts in which each word has three followers.
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "e", "ino", "u")]
    follow = {w: random.sample(words, 3) for w in words}
    texts = []
    for _ in range(120):
        text = [random.choice(words)]
        while len(text) < 80:
            text.append(random.choice(follow[text[-1]]))
        texts.append(text)
    mixed = [random.sample(t, len(t)) for t in texts[:20]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + mixed)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in pitman_yor.score_documents(docs, (docs.doc_id < 20) | (docs.doc_id >= 120)).collect()}
    for i in range(20):
        assert found[i].base_score == pytest.approx(found[120 + i].base_score)
        assert found[i].score > 0.6 * found[i].base_score > found[120 + i].score


def test_language_model_chances_sum_to_one(docs):
    blocks = pitman_yor.count_blocks(docs, F.lit(False), 3)
    asked = blocks.select(F.posexplode("asked").alias("shard", "one")).select("shard", "one.*")
    counted = asked.groupBy("shard").applyInArrow(pitman_yor._merge_counts, pitman_yor.COUNTED)
    sweeps = pitman_yor.sample_sweeps(counted, sweeps=3, kept=2, seed=0)
    shards = [pitman_yor.Shard.read(r.asDict()) for r in counted.collect()]
    predictions = [pitman_yor.Predictions(s, sweeps, 0) for s in shards]
    for before in (b"", b"one", b"never seen"):
        context = zlib.crc32(before) % pitman_yor.CONTEXTS
        total = predictions[0].of([b"not in any text"], np.array([1]), np.array([context]))[1].sum()
        for shard, prediction in zip(shards, predictions):
            size = len(shard.words)
            total += prediction.of(shard.words, np.ones(size, int), np.full(size, context))[1].sum()
        assert total == pytest.approx(1, abs=1e-4)


def test_nearest_vectors(spark):
    table = np.random.default_rng(5).integers(-9, 9, (700, 6)).astype(float)
    table[300:500] = table[300]
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    # Made-up faulty vectors take no part.
    rows += [(700, None), (750, [None] * 6), (800, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.nearest_vectors(vectors, "vec_id % 50 = 0").collect()}
    for q in range(0, 700, 50):
        scores = table @ table[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in order]
    assert len(found) == 70


def test_queries_of_a_shard_are_searched_in_blocks(spark, monkeypatch):
    table = np.random.default_rng(7).integers(-9, 9, (600, 4)).astype(float)
    table[100:] = table[100]
    whole = vector_search.best_in_shard

    def bounded(queries, vectors, k, radius):
        assert len(queries["id"]) <= 200
        return whole(queries, vectors, k, radius)

    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 100, raising=False)
    monkeypatch.setattr(vector_search, "best_in_shard", bounded)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id bigint, vector array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in vector_search.nearest_vectors(vectors, "true").collect()}
    scores = table @ table.T
    assert found == {(q, k + 1): i for q in range(600) for k, i in enumerate([i for i in np.lexsort((np.arange(600), -scores[q])) if i != q][:5])}


def test_empty_tables(docs, spark):
    none = docs.where("false")
    assert near_duplicates.group_documents(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert pitman_yor.score_documents(none, none.doc_id == 0).count() == 0
    assert vector_search.nearest_vectors(spark.createDataFrame([], "vec_id bigint, vector array<double>"), "true").count() == 0
