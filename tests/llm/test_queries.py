"""The functions over a folder of tables, against plain restatements on small rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shipment_audit.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, repeated lines and symbols, notices, and null, empty and very long ones."""
    random.seed(12)
    words = ["".join(random.choices("abcdefgÉß漢", k=random.randint(1, 6))) for _ in range(150)]
    found = [" ".join(random.choices(words, k=random.randint(20, 160))) for _ in range(30)]
    found += [found[0], found[1] + " more", found[2].upper(), "\n".join(["same line here", "", "same line here", " ", "# * | <b>"] * 9)]
    found += ["Text CC-BY here. All rights\nreserved; GNU General Public License v3", "cc by cc by", None, "", " \t\n", "x", "  y z", "long " * 30000]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 3 else None, f"host{i % 4}" if i % 5 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{root}/documents.parquet")
    table = np.random.default_rng(4).normal(size=(160, 5)).astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(table)] + [(200, None), (250, [math.inf] * 5)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    return root


def _by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_subword_digests(spark, folder, texts):
    coder = Tokenizer.from_file(queries.vocabulary_file())
    coder.no_truncation()
    coder.no_padding()
    for i, row in _by_id(queries.subword_digests(spark, folder)).items():
        ids = coder.encode(texts[i] or "", add_special_tokens=False).ids
        decoded = coder.decode(ids, skip_special_tokens=False)
        want = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == want


def test_quality_verdicts(spark, folder, texts):
    for i, row in _by_id(queries.quality_verdicts(spark, folder)).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        lines, seen, repeated_lines = text.split("\n"), set(), 0
        for line in lines:
            repeated_lines += line in seen and bool(WORD.search(line))
            seen.add(line)
        windows = Counter(zip(words, words[1:], words[2:]))
        starts = [k for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1]
        repeated = len({k + j for k in starts for j in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, repeated, failed)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == want
        assert not (failed and row.kept)


def test_license_notices(spark, folder, texts):
    for i, row in _by_id(queries.license_notices(spark, folder)).items():
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), texts[i] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in places})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want
        assert {b for _, b in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_held_out_texts_of_the_language_model(spark, folder, texts):
    rows = _by_id(queries.language_model_scores(spark, folder))
    assert {i for i, r in rows.items() if r.held_out} == {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    assert all(math.isfinite(r.score) and r.score <= 0 for r in rows.values())


def test_nearest_embeddings(spark, folder):
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 200").collect()}
    steps = {i: [math.floor(256 * x) for x in v] for i, v in stored.items()}
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in queries.nearest_embeddings(spark, folder).collect())
    want = []
    for q in (0, 50, 100, 150):
        scores = sorted((-sum(a * b for a, b in zip(steps[q], steps[i])), i) for i in steps if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])]
    assert found == want
