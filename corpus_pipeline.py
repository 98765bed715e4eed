"""Prepare a corpus for training, from raw documents to encoded texts.

`run(spark, folder)` reads the tables `documents` and `labels` of the folder.
Toxic documents go first, then all but one of each group of near-duplicates,
then passages that several documents share.  What is left is mixed so that each
source gives its share of words, and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_audit.llm import mixing, near_duplicates, queries, repeated_passages, subwords, toxicity
from shipment_audit.plans.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likelier toxic than not; rows without an id stay."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    toxic = toxicity.score_documents(docs, model).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(materialize(toxic, "toxic-documents"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; every document stays."""
    # The other columns travel as the key, so that no join has to tell rows without an id apart.
    others = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars")))
    cut = repeated_passages.remove_repeated_passages(docs.select(others.alias("doc_id"), "text"), length=200, whole_characters=True)
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*((new[c] if c in new else F.col("doc_id")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that each source gives its share of words."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each document into token ids, packed as little-endian 32-bit integers, and the text that they decode to."""
    encoded = subwords.encode_documents(docs, queries.vocabulary_file())
    return encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("subword encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to the written result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
