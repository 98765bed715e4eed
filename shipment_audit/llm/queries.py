"""The corpus operators applied to a folder of tables: one function of (spark, folder) each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_audit.llm import (
    filter_audit,
    host_rules,
    lexical_search,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    pitman_yor,
    repeated_passages,
    subwords,
    token_counts,
    toxicity,
    vector_search,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _hash_share(key: str, parts: int):
    """Which of `parts` a row belongs to, by the CRC-32 of its key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def subword_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again; digests of both to compare runs and shards by."""
    encoded = subwords.encode_documents(_table(spark, folder, "documents"), vocabulary_file())
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the ids is held out from training to measure accuracy."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"), _hash_share("doc_id", 5) != 0)
    scored = toxicity.score_documents(docs, model)
    return scored.select(
        "doc_id", (_hash_share("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, by their own measures and by their source's record."""
    judged = host_rules.judge_documents(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents and how freely each may be reused."""
    found = licenses.scan_documents(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_notices").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("notices", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("freedom").alias("score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources with weights 1, 2, 3 in turn takes from each document."""
    mix = mixing.mix_documents(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, compared by pairs of words."""
    groups = near_duplicates.group_documents(_table(spark, folder, "documents"), words=2, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes or more that occur twice are removed."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"), length=200)
    n_removed = F.col("n_bytes") - F.length("kept")
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of all documents; a seventh of the ids is held out to compare models on."""
    return pitman_yor.score_documents(_table(spark, folder, "documents"), _hash_share("doc_id", 7) == 2)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by inner product in steps of 1/256."""
    rows = _table(spark, folder, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vector_search.nearest_vectors(rows.where(finite).select("vec_id", steps.alias("vector")), "vec_id % 50 = 0", k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages and its length."""
    return main_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from all documents, in every order of applying them."""
    return filter_audit.audit_text_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents, and which are longer than a training window of 2,048."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def reference_statements() -> dict[str, str]:
    """SQL (DuckDB dialect) that states what a function of this module returns, by its name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(Path(__file__).parent.glob("*.sql"))}
