"""How text filters overlap, and what each removes in every order of applying them.

A document is reduced to the set of filters that it fails.  From these sets the
removals of every coalition of filters are tabulated: how many documents go if
just these filters are applied.  All that an order of filters does follows from
differences between coalitions, and a filter's Shapley value from fitting an
additive model to the coalitions by weighted least squares, exactly, in
rational numbers.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipment_audit.llm.words import WHITE

#: Letters of the text filters, in the order of their bits; the last is for repeated texts.
FILTERS = "ABCDE"


def shapley_weights(players: int) -> list[list[Fraction]]:
    """Row i holds what each coalition's value adds to player i's Shapley value.

    Shapley values are the coefficients of the additive model that fits all
    coalition values best, under the kernel weights (n - 1) / (C(n, s) s (n - s))
    for coalitions of s players, given that the coefficients add up to the
    value of the full coalition.  The normal equations of this fit, with one
    multiplier for the constraint, are linear in the coalition values, so they
    are solved once for all of them.  Coalitions are numbered by their bits.
    """
    full = (1 << players) - 1
    size = players + 1
    left = [[Fraction(0)] * size for _ in range(size)]
    right = [[Fraction(0)] * (full + 1) for _ in range(size)]
    for coalition in range(1, full):
        members = [i for i in range(players) if coalition >> i & 1]
        weight = Fraction(players - 1, comb(players, len(members)) * len(members) * (players - len(members)))
        for i in members:
            right[i][coalition] += weight
            for j in members:
                left[i][j] += weight
    for i in range(players):
        left[i][players] = left[players][i] = Fraction(1)
    right[players][full] = Fraction(1)
    for i in range(size):
        pivot = next(r for r in range(i, size) if left[r][i])
        left[i], left[pivot], right[i], right[pivot] = left[pivot], left[i], right[pivot], right[i]
        scale = left[i][i]
        left[i], right[i] = [x / scale for x in left[i]], [x / scale for x in right[i]]
        for r in range(size):
            if r != i and left[r][i]:
                factor = left[r][i]
                left[r] = [x - factor * y for x, y in zip(left[r], left[i])]
                right[r] = [x - factor * y for x, y in zip(right[r], right[i])]
    return right[:players]


def with_failures(texts: DataFrame) -> DataFrame:
    """Add `failed`: bits of the filters that `text` fails by itself.

    They stand for too few words, much repetition, many capitals and odd symbols.
    """
    # A column of its own, so that each text is cut into words once.
    texts = texts.withColumn("words", F.array_remove(F.split("text", WHITE), ""))
    texts = texts.select("*", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct")).drop("words")
    length = F.char_length("text")
    capitals = length - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))
    failures = [
        F.col("n_words") < 200,
        100 * F.col("n_distinct").cast("long") < 50 * F.col("n_words").cast("long"),
        100 * capitals.cast("long") > 3 * length.cast("long"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    return texts.withColumn("failed", sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0)))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and by the set of filters that they fail.

    `docs` has `doc_id`, `text` and `lang`, `labels` has `doc_id`, `quality` and
    `toxic`.  Returns `part` (the language; empty for none), `failed` (one bit
    for each filter), `n` and, of these, `good` (quality 1) and `toxic`
    (toxic 1).  The last bit marks texts that a smaller `doc_id` has as well.
    Copies are counted before they meet, so a text that makes up much of the
    table is no more work than any other.
    """
    # Rows without an id match no label; their texts deal them over all tasks.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0).alias("spread")
    texts = docs.select("doc_id", spread, F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")
    read = with_failures(texts).select("doc_id", "spread", "part", digest, "failed")
    marked = labels.groupBy("doc_id", F.lit(0).cast("long").alias("spread")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    kind = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    same_row = read.join(marked, ["doc_id", "spread"], "left").groupBy("doc_id", "spread", "part", "digest", "failed", *kind).count()
    has_id = F.col("doc_id").isNotNull()
    copies = same_row.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("count").alias("n"),
        F.coalesce(F.sum(F.when(has_id, F.col("count"))), F.lit(0)).alias("with_id"),
        F.min(F.when(has_id, F.struct("doc_id", "count"))).alias("first"),
    )
    # One row for each part and label of a text by now, so no window is larger than their number.
    smallest = copies.selectExpr("*", "min(first.doc_id) OVER (PARTITION BY digest) AS smallest")
    originals = F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.count")).otherwise(0)
    repeats = F.col("with_id") - F.coalesce(originals, F.lit(0))
    both = F.explode(F.array(F.struct(F.col("failed"), (F.col("n") - repeats).alias("n")), F.struct((F.col("failed") + 16).alias("failed"), repeats.alias("n"))))
    split = smallest.select("part", "good", "toxic", both.alias("row")).where("row.n > 0")
    return split.groupBy("part", F.col("row.failed").alias("failed")).agg(
        F.sum("row.n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("row.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("row.n")).otherwise(0)).alias("toxic"),
    )


def coalition_removals(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every coalition of filters removes from each part.

    `counts` is what `failure_counts` returns.  Returns `part`, `total` and
    `removals`, an array whose element s + 1 tells for the coalition with bits s
    how many documents fail one of its filters (`n`), and how many of these are
    `good` and `toxic`.
    """
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    sums = [F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "toxic")]
    every = F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))).alias("coalition")
    table = counts.select("*", every).groupBy("part", "coalition").agg(F.sum("n").alias("total"), *sums)
    by_bits = F.sort_array(F.collect_list(F.struct("coalition", "n", "good", "toxic")))
    return table.groupBy("part").agg(F.max("total").alias("total"), by_bits.alias("removals"))


def audit_orders(removals: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of every order of the filters does to each part.

    `removals` is what `coalition_removals` returns.  Returns one row for each
    `part`, `filter_order` and `step`: the documents `kept` after the step,
    `removed` by it, `redundant` (they fail its filter too, but were gone),
    `unique_fails` (they fail no other filter), the `good_lost` and
    `toxic_lost` among the removed, and `shapley`, the filter's removals summed
    over all orders.  An empty table gives no rows.
    """
    players = len(filters)
    full = (1 << players) - 1
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    steps = removals.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(players))).alias("step"))

    def bit(position: Column | int) -> Column:
        letter = F.substring("filter_order", position, 1)
        return F.element_at(F.create_map(*(x for i, c in enumerate(filters) for x in (F.lit(c), F.lit(1 << i)))), letter)

    earlier = sum((F.when(F.col("step") > i, bit(i)).otherwise(0) for i in range(1, players)), F.lit(0))
    steps = steps.withColumns({"before": earlier, "own": bit(F.col("step"))})

    def removed(coalition: Column | int, count: str = "n") -> Column:
        return F.element_at("removals", (coalition if isinstance(coalition, Column) else F.lit(coalition)) + 1)[count]

    before, own = F.col("before"), F.col("own")
    after = before + own
    here = removed(after) - removed(before)
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - removed(after)).alias("kept"),
        here.alias("removed"),
        (removed(own) - here).alias("redundant"),
        (removed(full) - removed(F.lit(full) - own)).alias("unique_fails"),
        (removed(after, "good") - removed(before, "good")).alias("good_lost"),
        (removed(after, "toxic") - removed(before, "toxic")).alias("toxic_lost"),
        F.element_at(_summed_shapley(players), F.position(F.substring("filter_order", F.col("step"), 1), F.lit(filters))).alias("shapley"),
    )


def _summed_shapley(players: int) -> Column:
    """Array of each filter's Shapley value times the number of orders, which is whole."""
    weights = [[int(w * factorial(players)) for w in row] for row in shapley_weights(players)]
    return F.array(*(sum((F.element_at("removals", s + 1)["n"] * w for s, w in enumerate(row) if w), F.lit(0)).cast("long") for row in weights))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five text filters on all documents, by language.

    Null texts and languages count as empty ones, and label rows of one id as
    one label.  Repeated rows with one `doc_id` count each, but are no copies of
    each other.  Rows without an id are never copies, nor do they make others so.
    """
    return audit_orders(coalition_removals(failure_counts(docs, labels)))
