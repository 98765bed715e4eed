"""Mix the texts of several sources so that each contributes a target number of words.

Every source gets a word target from its weight.  A source's texts are first
copied as often as its target holds the whole source; the rest of the target
is filled by Pareto order sampling: texts are ranked by the odds of a random
number divided by the odds of their inclusion probability, and taken in this
order.  A text that is larger than what is left of the target is passed over.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipment_audit.llm.words import count_words, single_spaced
from shipment_audit.plans.storage import materialize

#: Ranks have 40 bits from the draw; 22 more keep repeated rows apart.
DRAW_BITS, ROW_BITS = 40, 22
#: Ranks are summed in steps of about an 8,192nd of their distance from where the ranking goes on.
STEP_BITS = 14
STRETCHES = "array<struct<start: bigint, stop: bigint, most: double>>"


def source_targets(sized: DataFrame, weights: Sequence[int], most_copies: int) -> DataFrame:
    """Word target of every source, from a table with source and size.

    Sources in code-point order (null last) take the weights in turn and share
    all words by them.  No target exceeds `most_copies` times its source; what
    that leaves is shared again among the others.  With sources ordered by cap
    per weight, the share of one weight unit is the largest of those that
    result from capping the first k sources, for any k.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.pow("size", F.lit(1.5))).alias("powered"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    capped = weighed.withColumn("cap", most_copies * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    shares = capped.withColumn("share", left / F.sum("weight").over(later))
    target = F.least(F.col("cap").cast("double"), F.max("share").over(everything) * F.col("weight"))
    return shares.select("source", "source_size", "powered", target.alias("target"))


def _follow(fill: Column, step: Column) -> Column:
    """One step of the ranking: take it whole, pass over it, or halt at it if only some of its texts fit."""

    def state(room=fill.room, start=fill.start, most=fill.most, taken=fill.taken, halt=fill.halt) -> Column:
        return F.struct(room.alias("room"), start.alias("start"), most.alias("most"), taken.alias("taken"), halt.alias("halt"))

    closed = F.concat(fill.taken, F.array(F.struct(fill.start.alias("start"), step.step.alias("stop"), fill.most.alias("most"))))
    return (
        F.when(fill.halt.isNotNull() | (step.least > fill.most), fill)
        .when(step.words <= fill.room, state(room=fill.room - step.words))
        .when(step.least > fill.room, state(start=step.step, most=fill.room, taken=closed))
        # A single rank cannot be divided.
        .when(step.width == 1, state(start=step.step + 1, most=fill.room, taken=closed))
        .otherwise(state(halt=step.step))
    )


def fill_targets(drawn: DataFrame) -> DataFrame:
    """What each source takes from its ranking: `mixed` (the source), `room` (words left open) and `taken`.

    `drawn` has source, size, rank and wanted (words to fill).  `taken` lists
    stretches of the ranking: of the ranks from `start` to before `stop`, all
    texts of at most `most` words are taken.

    Each round sums the texts that still fit in steps and follows these down the
    ranking.  Where only some texts of a step fit, the next round goes on from
    there in finer steps.  It ends when no text is left that fits.
    """
    ranked = drawn.where("rank is not null")
    state = ranked.groupBy(F.col("source").alias("mixed")).agg(F.first("wanted").alias("room"))
    state = materialize(state.select("mixed", "room", F.lit(0).cast("bigint").alias("place"), F.array().cast(STRETCHES).alias("taken")), "mix-rounds")
    ended = []
    while not state.isEmpty():
        fitting = ranked.join(state.select("mixed", "room", "place"), F.col("source").eqNullSafe(F.col("mixed")))
        fitting = fitting.where("rank >= place and size <= room").withColumn("away", F.col("rank") - F.col("place"))
        fitting = fitting.withColumn("width", F.expr(f"shiftleft(1L, greatest(length(bin(away)) - {STEP_BITS}, 0))"))
        step = (F.col("rank") - F.col("away") % F.col("width")).alias("step")
        steps = fitting.groupBy("mixed", step, "width").agg(F.sum("size").alias("words"), F.min("size").alias("least"))
        listed = steps.groupBy(F.col("mixed").alias("listed")).agg(F.sort_array(F.collect_list(F.struct("step", "width", "words", "least"))).alias("steps"))
        begin = F.struct("room", F.col("place").alias("start"), F.col("room").alias("most"), "taken", F.lit(None).cast("bigint").alias("halt"))
        followed = state.join(listed, F.col("mixed").eqNullSafe(F.col("listed"))).select("mixed", F.aggregate("steps", begin, _follow).alias("fill"))
        last = F.struct(F.col("fill.start").alias("start"), F.coalesce("fill.halt", F.lit((1 << 63) - 1)).alias("stop"), F.col("fill.most").alias("most"))
        after = materialize(followed.select("mixed", "fill.room", F.col("fill.halt").alias("place"), F.concat("fill.taken", F.array(last)).alias("taken")), "mix-rounds")
        # Sources without a text that fits have no steps and end as they are.
        ended += [state.join(after.select(F.col("mixed").alias("listed")), F.col("mixed").eqNullSafe(F.col("listed")), "left_anti"), after.where("place is null")]
        state = after.where("place is not null")
    return reduce(DataFrame.union, ended, state).select("mixed", "room", "taken")


def _copies(rows: DataFrame, weights: Sequence[int], most_copies: int, seed: int) -> DataFrame:
    """`mix_documents` for rows with a unique number `row`, which it returns as well."""
    draw = F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")
    sized = materialize(rows.select("row", "doc_id", "source", count_words(single_spaced(F.col("text"))).alias("size"), draw), "text-sizes")
    targets = materialize(source_targets(sized, weights, most_copies), "source-targets").withColumnRenamed("source", "mixed")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("mixed"))).drop("mixed")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate + 1e-9)
    chance = F.least(F.col("part") * F.sqrt("size") * F.col("source_size") / F.col("powered"), F.lit(0.999))
    random = (F.pmod("draw", F.lit(1 << DRAW_BITS)) + 0.5) / (1 << DRAW_BITS)
    odds = random / (1 - random) * (1 - F.col("chance")) / F.col("chance")
    rank = F.floor(odds / (1 + odds) * (1 << DRAW_BITS)) * (1 << ROW_BITS) + F.pmod(F.xxhash64("row"), F.lit(1 << ROW_BITS))
    drawn = (
        joined.withColumn("whole", whole)
        .withColumn("part", F.greatest(rate - whole, F.lit(0.0)))
        .withColumn("wanted", F.col("part") * F.col("source_size"))
        .withColumn("chance", F.when((F.col("size") > 0) & (F.col("part") > 0), chance))
        .withColumn("rank", rank)
        .drop("chance", "part", "powered", "draw")
    )
    drawn = materialize(drawn, "text-draws")
    within = F.exists("taken", lambda t: (F.col("rank") >= t.start) & (F.col("rank") < t.stop) & (F.col("size") <= t.most))
    filled = drawn.join(fill_targets(drawn), F.col("source").eqNullSafe(F.col("mixed")), "left")
    filled = filled.withColumn("drawn", F.coalesce(within, F.lit(False))).drop("mixed", "taken")

    misfit = F.abs(F.col("size") - F.col("room"))
    closing = filled.where(~F.col("drawn") & F.col("rank").isNotNull() & (misfit < F.col("room"))).groupBy("source").agg(F.min(F.struct(misfit, "rank", "row")).row.alias("row"))
    closing = closing.select("row", F.lit(1).alias("closes"))
    taken = F.col("whole") + F.col("drawn").cast("int") + F.coalesce("closes", F.lit(0))
    return filled.join(closing, "row", "left").select("row", "doc_id", "source", "size", "source_size", "target", taken.cast("int").alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each text, one row for each input row.

    Returns doc_id, source, size (words), source_size and target (words, of
    the text's source) and copies.

    Inclusion probabilities grow with the square root of a text's size, so long
    texts are settled early and short ones close the gap.  When no text fits any
    more, one further text of each source is taken if that brings the source
    closer to its target.  Random numbers come from a hash of doc_id, text and
    `seed`: reruns agree.

    Empty and null texts have size 0; a source without words has target 0, and
    repeated rows are drawn one by one.
    """
    return _copies(docs.withColumn("row", F.monotonically_increasing_id()), weights, most_copies, seed).drop("row")


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as `mix_documents` takes it."""
    # Written first: row numbers change when a table is computed again.
    rows = materialize(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    copies = _copies(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), weights, most_copies, seed)
    joined = rows.join(copies.where("copies > 0").select("row", "copies"), "row")
    return joined.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")
