"""Stages of the corpus pipeline on rows that an id does not tell apart."""

from collections import Counter

import corpus_pipeline


def test_rows_without_an_id_stay_single(spark):
    # Made-up texts, one passage of them shared.
    shared = " ".join(f"shared{i}" for i in range(40))
    rows = [(None if i % 2 else i, f"s{i % 3}", " ".join(f"own{i}x{k}" for k in range(30)) + " " + shared, 0) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, n_chars int")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.schema.names == docs.schema.names
    found = cut.collect()
    assert Counter((r.doc_id, r.source, r.text.split()[0]) for r in found) == Counter((i, s, t.split()[0]) for i, s, t, _ in rows)
    assert all(r.n_chars == len(r.text) and "shared20" not in r.text for r in found)
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert max(mixed.values()) <= 3
    assert sum(mixed.values()) <= 14


def test_encoded_documents_carry_their_decoded_text(spark):
    docs = spark.createDataFrame([(1, "The Cat sat."), (2, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert found[1].n_tokens * 4 == len(found[1].token_ids) > 0
    assert found[1].decoded.replace("</w>", "").replace(" ", "") == "thecatsat."
    assert (found[2].n_tokens, found[2].decoded) == (0, "")
