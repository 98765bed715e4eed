"""Token counts, the filter audit and ranked search against plain versions of the same rules."""

import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations
from math import factorial, floor, log

import pytest
from tokenizers import Tokenizer

from oracle import compare, duckdb_rows
from shipment_audit.llm import filter_audit, lexical_search, queries, subwords, token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return queries.vocabulary_file()


def test_token_counts_equal_the_library(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    random.seed(3)
    parts = [*"aB'sS tT \n\x1c\x85,.!?9½٣ÉΣςßİ漢字🙂", "<|endoftext|>", "don't", "internationalization", " the", " of", " xqzzvk"]
    # Made-up texts, with a single word of 200,000 letters among them.
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(2000)] + [None, "", " \n", "the " * 50_000, "ab" * 100_000]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(7, texts[7], 0, "x"), (None, "the end", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int, key string")
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows]
    assert Counter(map(tuple, token_counts.count_tokens(docs, vocabulary).collect())) == Counter(expected)
    assert token_counts.count_tokens(docs.where("false"), vocabulary).count() == 0


def test_only_words_that_stay_whole_count_as_one(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    whole = token_counts.whole_tokens(subwords.codec(vocabulary))
    assert {"the", "of", ","} <= whole
    sample = random.Random(4).sample(sorted(whole), 3000)
    assert all(len(e.ids) == 1 for e in library.encode_batch(sample, add_special_tokens=False))


def test_least_squares_gives_shapley_values():
    """Against the mean marginal value over all orders, for random coalition values."""
    random.seed(5)
    for players in (2, 3, 5):
        values = [0, *(random.randint(0, 99) for _ in range((1 << players) - 1))]
        sums = [0] * players
        for order in permutations(range(players)):
            coalition = 0
            for i in order:
                sums[i] += values[coalition | 1 << i] - values[coalition]
                coalition |= 1 << i
        fitted = [sum(w * v for w, v in zip(row, values)) for row in filter_audit.shapley_weights(players)]
        assert fitted == [Fraction(s, factorial(players)) for s in sums]


def test_filter_audit_equals_applying_the_filters(spark):
    # Made-up texts: copies in several languages, without an id, and with repeated rows.
    varied = " ".join(f"word{i}" for i in range(220))
    texts = [varied, varied + " $", "short", "SHOUT " * 250, "again " * 300, "", None, " \n"]
    random.seed(6)
    rows = [(i, random.choice(texts), random.choice(["en", "de", "", None]), "x") for i in range(120)]
    rows += [rows[5], rows[5], (None, varied, "en", "x"), (None, varied, "en", "x")]
    labels = [(i, random.choice([0, 1, None]), random.choice([0, 1, None])) for i in range(0, 150, 2)] + [(4, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, removed string")
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")

    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    expected = defaultdict(Counter)
    for i, text, lang, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        capitals = len(re.findall("[A-Z]", text))
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * capitals > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and i > first[text],
        }
        good = i is not None and any(k == i and q == 1 for k, q, _ in labels)
        toxic = i is not None and any(k == i and t == 1 for k, _, t in labels)
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                counts = expected[lang or "", order, step]
                here = failed[letter] and not gone
                counts["redundant"] += failed[letter] and gone
                counts["removed"] += here
                counts["good_lost"] += here and good
                counts["toxic_lost"] += here and toxic
                counts["unique_fails"] += failed[letter] and sum(failed.values()) == 1
                gone = gone or failed[letter]
                counts["kept"] += not gone
    shapley = Counter()
    for (part, order, step), counts in expected.items():
        shapley[part, order[step - 1]] += counts["removed"]

    found = filter_audit.audit_text_filters(docs, marks).collect()
    assert len(found) == len(expected) == 3 * 120 * 5
    for r in found:
        counts = expected[r.part, r.filter_order, r.step]
        assert all(r[c] == counts[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")), r
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit_text_filters(docs.where("false"), marks).count() == 0
    assert sum(r.toxic_lost for r in filter_audit.audit_text_filters(docs, marks.where("false")).collect()) == 0


def plain_ranking(docs, items, k):
    """Every document scored for every item, one by one."""
    held = [(i, Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in held]
    n, total, df = sum(x > 0 for x in lengths), sum(lengths), Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        words = Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        scores = []
        for (i, counts), length in zip(held, lengths):
            m = 75 + 25 * length * n // total
            score = sum(
                times * floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t, times in words.items()
                if t in counts
            )
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)]
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    random.seed(7)
    # Made-up words, some far more frequent than others.
    words = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    docs = [(i, " ".join(random.choices(words, weights, k=random.randint(1, 60)))) for i in range(600)]
    docs += [(600 + i, docs[3][1]) for i in range(30)] + [docs[3], (None, docs[3][1]), (700, None), (701, ""), (702, "?! "), (703, "W1 É É w1-w2 " * 3000)]
    items = [(i, " ".join(random.choices(words, k=random.randint(1, 25)))) for i in range(40)] + [(50, None), (51, "-"), (52, "unseen"), (53, "É w1 W1")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    expected = Counter(plain_ranking(docs, items, 7))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        assert Counter(map(tuple, lexical_search.rank_documents(table, asked, k=7).collect())) == expected
        monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 17)
        assert Counter(map(tuple, lexical_search.rank_documents(table, asked, k=7).collect())) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert lexical_search.rank_documents(table.where("false"), asked).count() == 0
    assert lexical_search.rank_documents(table, asked.where("false")).count() == 0


@pytest.mark.parametrize("name", sorted(queries.reference_statements()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, name):
    found = getattr(queries, name)(spark, f"{data_dir}/{folder}")
    names, expected = duckdb_rows(f"{data_dir}/{folder}", queries.reference_statements()[name])
    assert found.columns == names
    assert compare(found.collect(), expected) is None
