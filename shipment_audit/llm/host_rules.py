"""Quality rules on texts, and on the hosts they come from.

A text is judged by its own measures, and by how often its host's texts break
the rules.  A host's failure rate is shrunk towards the rate that is usual
among all hosts: a beta prior is fitted to the hosts' rates by their mean and
variance, so a small host needs more evidence than a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipment_audit.llm.words import count_words, single_spaced
from shipment_audit.plans.storage import materialize

#: What each rule rejects, over the measures of `measure`.
RULES = {
    "few_words": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
#: Rules that reject a text by themselves; the others only count against its host.
OWN_RULES = ("few_words", "repetitive")


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Count words, symbols and repeats of every whole text, without a shuffle.

    `n_repeat_words` are the words inside three-word windows that occur at
    least twice in the text.  Windows are compared by 64-bit hash; only texts
    with a repeated window go on to the sort that finds the words it covers.
    """
    texts = docs.select("doc_id", F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    spaced = texts.withColumn("spaced", single_spaced(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = spaced.select(
        "doc_id",
        "host",
        count_words(F.col("spaced")).alias("n_words"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.char_length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        lines.alias("lines"),
        F.split("spaced", " ").alias("words"),
    )
    last = F.greatest(F.size("words") - 2, F.lit(0))
    windows = F.transform(F.slice("words", 1, last), lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = counted.select(
        "doc_id", "host", "n_words", "n_symbols", "word_chars",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeated, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    return hashed.withColumn("placed", placed).select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", _covered_words().alias("n_repeat_words")
    )


def _covered_words() -> Column:
    """Words covered by windows whose hash a neighbour in the sorted array `placed` shares."""
    shared = F.filter("placed", lambda x, i: (x.w == F.get("placed", i + 1).w) | (x.w == F.get("placed", i - 1).w))
    starts = F.array_sort(F.transform(shared, lambda x: x.i))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    grown = F.aggregate(
        starts,
        start,
        lambda seen, i: F.struct((seen.words + i + 3 - F.greatest(i, seen.end)).alias("words"), (i + 3).alias("end")),
        lambda seen: seen.words,
    )
    return F.coalesce(grown, F.lit(0)).cast("long")


def host_verdicts(measured: DataFrame, highest_rate: float = 0.5) -> DataFrame:
    """Judge every host: its texts, the shrunk failure rate of each rule, and `host_failed`.

    For each rule, the prior's mean m and weight k follow from the mean and
    variance of the hosts' rates, each host weighing as many texts as it has:
    rate = (failures + m k) / (texts + k).  Rates of hosts with few texts differ
    by chance alone, so what chance explains is taken off the variance first.
    If nothing is left, the prior weighs as much as all texts together.  A host
    fails if one rule's rate exceeds `highest_rate`.
    """
    counts = [F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_texts"), *counts)
    total = F.sum("n_texts")
    priors = []
    for name in RULES:
        mean = F.sum(name) / total
        spread = F.sum(F.col(name) * F.col(name) / F.col("n_texts")) / total - mean * mean
        noise = mean * (1 - mean)
        # A host of n texts adds m (1 - m) / n by chance; weighed by its texts, that is the same for all hosts.
        between = spread - noise * F.count("*") / total
        # The variance between hosts of a beta distribution is m (1 - m) / (k + 1).
        weight = F.when(between * total > noise, noise / between - 1).otherwise(total)
        priors += [mean.alias(f"{name}_mean"), F.greatest(weight, F.lit(1.0)).alias(f"{name}_weight")]
    prior = hosts.agg(*priors)  # one row
    rated = hosts.join(F.broadcast(prior))
    rates = [((F.col(n) + F.col(f"{n}_mean") * F.col(f"{n}_weight")) / (F.col("n_texts") + F.col(f"{n}_weight"))).alias(f"{n}_rate") for n in RULES]
    failed = F.greatest(*(F.col(f"{n}_rate") for n in RULES)) > highest_rate
    return rated.select("host", "n_texts", *rates).withColumn("host_failed", failed)


def judge_documents(docs: DataFrame, host: str = "source", highest_rate: float = 0.5) -> DataFrame:
    """Measures and verdicts of every text, one row for each input row.

    Returns doc_id, the measures of `measure`, `base_failed` (a rule of its own
    rejects the text), `host_failed` and `kept`.  A null text has no words and
    fails; texts without a host are judged as one host.  The measures are
    written once to the shared work folder, so texts are read only once.
    """
    measured = materialize(measure(docs, host), "text-measures")
    verdicts = host_verdicts(measured, highest_rate).select(F.col("host").alias("judged"), "host_failed")
    own = F.expr(" or ".join(f"({RULES[name]})" for name in OWN_RULES))
    return (
        measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged")), "left")
        .drop("host", "judged")
        .withColumn("base_failed", own)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )
