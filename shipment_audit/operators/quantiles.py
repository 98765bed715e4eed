"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact `percentile` aggregate keeps a map of every distinct value in
the final task, which does not hold for money columns over billions of rows.
`exact_quantiles` finds each needed order statistic by histogram refinement
instead: count rows per equal-width bucket (a partial aggregation, so only
`bins` small rows per interval reach the driver), descend into the bucket
that holds the wanted rank, and finish by counting distinct values once the
bucket is small.  A run takes a handful of passes over a narrow projection
and never collects more than `bins` groups or `collect_limit` values per
interval.  Interpolation between the two neighbouring order statistics
follows the usual linear rule at position (n - 1) p.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class _Interval:
    column: str
    low: float
    high: float


def _lerp(a: float, b: float, t: float) -> float:
    diff = b - a
    if t >= 0.5:
        return b - diff * (1 - t)
    return a + diff * t


def _position(n: int, p: float) -> float:
    # (n - 1) p, evaluated the way common array libraries do it.
    return n * p + (1 + p * -1) - 1


def _histogram(df: DataFrame, intervals: list[_Interval], bins: int, guard: bool):
    """Per interval: sorted (bucket, count, min, max); bucket -1 counts values outside."""
    entries = []
    for i, iv in enumerate(intervals):
        v = F.col(iv.column)
        scale = bins / (iv.high - iv.low)
        bucket = F.least(F.floor((v - F.lit(iv.low)) * F.lit(scale)), F.lit(bins - 1))
        inside = (v >= iv.low) & (v <= iv.high)
        entries.append(
            F.when(inside, F.struct(F.lit(i).alias("i"), bucket.cast("long").alias("b"), v.alias("v")))
        )
        if guard:
            entries.append(
                F.when(
                    v.isNotNull() & ~inside,
                    F.struct(F.lit(i).alias("i"), F.lit(-1).cast("long").alias("b"), v.alias("v")),
                )
            )
    rows = (
        df.select(F.explode(F.array_compact(F.array(*entries))).alias("e"))
        .groupBy(F.col("e.i").alias("i"), F.col("e.b").alias("b"))
        .agg(F.count("*").alias("n"), F.min("e.v").alias("lo"), F.max("e.v").alias("hi"))
        .collect()
    )
    out: dict[int, list[tuple[int, int, float, float]]] = {i: [] for i in range(len(intervals))}
    for r in rows:
        out[r["i"]].append((r["b"], r["n"], r["lo"], r["hi"]))
    for lst in out.values():
        lst.sort()
    return out


def _distinct_counts(df: DataFrame, intervals: list[_Interval]):
    """Per interval: sorted (value, count) of the values inside it."""
    entries = [
        F.when(
            (F.col(iv.column) >= iv.low) & (F.col(iv.column) <= iv.high),
            F.struct(F.lit(i).alias("i"), F.col(iv.column).alias("v")),
        )
        for i, iv in enumerate(intervals)
    ]
    rows = (
        df.select(F.explode(F.array_compact(F.array(*entries))).alias("e"))
        .groupBy(F.col("e.i").alias("i"), F.col("e.v").alias("v"))
        .count()
        .collect()
    )
    out: dict[int, list[tuple[float, int]]] = {i: [] for i in range(len(intervals))}
    for r in rows:
        out[r["i"]].append((r["v"], r["count"]))
    for lst in out.values():
        lst.sort()
    return out


def order_statistics(
    df: DataFrame,
    ranks: dict[str, list[int]],
    bounds: dict[str, tuple[float, float]],
    bins: int = 2048,
    collect_limit: int = 20_000,
    max_rounds: int = 64,
    first_round: dict[str, list] | None = None,
) -> dict[str, dict[int, float]]:
    """Exact k-th smallest non-null values (0-based `ranks`) of each column.

    `bounds[c]` must hold every non-null value of column `c`.  A histogram
    already taken over a column's whole range (`first_round[c]`, a sorted
    list of (bucket, count, min, max)) replaces the first pass for it.
    """
    first_round = first_round or {}
    result: dict[str, dict[int, float]] = {c: {} for c in ranks}
    # Pending: (column, rank within interval, original rank, interval)
    pending = []
    for c, ks in ranks.items():
        lo, hi = bounds[c]
        for k in sorted(set(ks)):
            if lo == hi:
                result[c][k] = float(lo)
            else:
                pending.append((c, k, k, (float(lo), float(hi))))
    finals = []
    rounds = 0
    while pending:
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError("quantile refinement did not converge")
        keys = sorted({(c, iv) for c, _, _, iv in pending if not (rounds == 1 and c in first_round)})
        index = {key: i for i, key in enumerate(keys)}
        hist = _histogram(df, [_Interval(c, lo, hi) for c, (lo, hi) in keys], bins, guard=False) if keys else {}
        next_pending = []
        for c, local, k, iv in pending:
            if rounds == 1 and c in first_round:
                buckets = first_round[c]
            else:
                buckets = hist[index[(c, iv)]]
            before = 0
            for _, cnt, mn, mx in buckets:
                if local < before + cnt:
                    inner = local - before
                    if mn == mx:
                        result[c][k] = float(mn)
                    elif cnt <= collect_limit:
                        finals.append((c, inner, k, (float(mn), float(mx))))
                    else:
                        next_pending.append((c, inner, k, (float(mn), float(mx))))
                    break
                before += cnt
            else:
                raise RuntimeError(f"rank {k} of {c} is outside the data")
        pending = next_pending
    if finals:
        keys = sorted({(c, iv) for c, _, _, iv in finals})
        index = {key: i for i, key in enumerate(keys)}
        values = _distinct_counts(df, [_Interval(c, lo, hi) for c, (lo, hi) in keys])
        for c, local, k, iv in finals:
            before = 0
            for v, cnt in values[index[(c, iv)]]:
                if local < before + cnt:
                    result[c][k] = float(v)
                    break
                before += cnt
    return result


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probabilities: list[float],
    domains: dict[str, tuple[float, float]] | None = None,
    bins: int = 2048,
    collect_limit: int = 20_000,
) -> dict[str, dict]:
    """Exact linear-interpolated quantiles of each column, nulls ignored.

    Returns `{column: {"n": rows, "quantiles": [value or None per p]}}`.
    When `domains` guarantees each column's range, the first histogram pass
    also yields the counts (a value outside the domain is an error);
    otherwise one aggregate pass finds count, min and max first.
    """
    narrow = df.select(*columns)
    stats: dict[str, tuple[int, float, float]] = {}
    first_round: dict[str, list] = {}
    if domains is None:
        row = narrow.agg(
            *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
            *[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
            *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)],
        ).first()
        for i, c in enumerate(columns):
            stats[c] = (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"])
    else:
        # One pass both counts the rows and histograms the whole domain.
        intervals = [_Interval(c, float(domains[c][0]), float(domains[c][1])) for c in columns]
        hist = _histogram(narrow, intervals, bins, guard=True)
        for i, c in enumerate(columns):
            outside = sum(cnt for b, cnt, _, _ in hist[i] if b < 0)
            if outside:
                raise ValueError(f"{outside} values of {c} fall outside {domains[c]}")
            inside = [(b, cnt, mn, mx) for b, cnt, mn, mx in hist[i] if b >= 0]
            n = sum(x[1] for x in inside)
            lo = min((x[2] for x in inside), default=None)
            hi = max((x[3] for x in inside), default=None)
            stats[c] = (n, lo, hi)
            first_round[c] = inside
    ranks: dict[str, list[int]] = {}
    plan: dict[str, list[tuple[int, int, float]]] = {}
    for c in columns:
        n = stats[c][0]
        if n == 0:
            continue
        plan[c] = []
        for p in probabilities:
            pos = _position(n, p)
            lo_rank = int(math.floor(pos))
            hi_rank = min(lo_rank + 1, n - 1)
            plan[c].append((lo_rank, hi_rank, pos - lo_rank))
            ranks.setdefault(c, []).extend([lo_rank, hi_rank])
    found = order_statistics(
        narrow,
        ranks,
        {c: (stats[c][1], stats[c][2]) for c in ranks},
        bins=bins,
        collect_limit=collect_limit,
        first_round=first_round,
    )
    out = {}
    for c in columns:
        n = stats[c][0]
        if n == 0:
            out[c] = {"n": 0, "quantiles": [None for _ in probabilities]}
            continue
        values = [_lerp(found[c][a], found[c][b], t) for a, b, t in plan[c]]
        out[c] = {"n": n, "quantiles": values}
    return out


def quantiles_by_group(df: DataFrame, group: str, columns: list[str], probabilities: list[float], steps: int = 256) -> DataFrame:
    """Exact linear-interpolated quantiles of every group, nulls ignored.

    Returns one row per group, with an array `<column>_quantiles` for each
    column.  Values are first counted in buckets, `steps` for each factor of e,
    so a group of any size has a few thousand of them; only the buckets that
    hold a wanted rank are then sorted, each by itself.
    """
    entries = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in columns)))
    values = df.select(group, entries.alias("e")).select(group, "e.*").where("value is not null")
    size = F.signum("value") * F.log1p(F.abs("value"))
    counts = values.groupBy(group, "measure", "value").agg(F.count("*").alias("n")).withColumn("bucket", F.floor(size * steps))

    series = Window.partitionBy(group, "measure")
    buckets = counts.groupBy(group, "measure", "bucket").agg(F.sum("n").alias("held"))
    buckets = buckets.withColumns({"rows": F.sum("held").over(series), "upto": F.sum("held").over(series.orderBy("bucket"))})
    ranks = [(F.floor(_position(F.col("rows"), p)), p) for p in probabilities]
    holds = F.lit(False)
    for rank, _ in ranks:
        holds = holds | ((rank < F.col("upto")) & (rank + 1 >= F.col("upto") - F.col("held")))
    wanted = buckets.where(holds).select(group, "measure", "bucket", "rows", (F.col("upto") - F.col("held")).alias("before"))

    inner = Window.partitionBy(group, "measure", "bucket").orderBy("value")
    placed = counts.join(wanted, [group, "measure", "bucket"]).withColumn("upto", F.col("before") + F.sum("n").over(inner))

    def at(rank):
        return F.max(F.when((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("n")), F.col("value")))

    found = []
    for rank, p in ranks:
        low, high = at(rank), at(F.least(rank + 1, F.col("rows") - 1))
        part = F.max(_position(F.col("rows"), p) - rank)
        found.append(F.when(part >= 0.5, high - (high - low) * (1 - part)).otherwise(low + (high - low) * part))
    quantiles = placed.groupBy(group, "measure").agg(F.array(*found).alias("q"))
    return quantiles.groupBy(group).agg(*(F.max(F.when(F.col("measure") == c, F.col("q"))).alias(f"{c}_quantiles") for c in columns))


def approximate_quantiles(
    df: DataFrame, columns: list[str], probabilities: list[float], rank_error: float = 0.01
) -> DataFrame:
    """One-pass quantile sketch per column (`percentile_approx`), as a one-row DataFrame.

    Column `q_<column>` holds an array with one value per probability; each
    value is a member of the column whose rank lies within `rank_error * n`
    of the exact rank.
    """
    accuracy = max(100, int(math.ceil(1.0 / rank_error)) * 10)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return df.agg(
        *[F.percentile_approx(c, probs, accuracy).alias(f"q_{c}") for c in columns]
    )
