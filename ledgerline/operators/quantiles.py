"""Exact order statistics and quantiles without gathering a column in one place.

Spark's exact ``percentile`` keeps a map of every distinct value in one
aggregation buffer, and a global sort funnels the ordered column through the
driver or one task. Here an exact k-th smallest value is found by histogram
refinement instead: each pass is one distributed aggregate that counts the
values of the current bracket in ``buckets`` equal-width buckets (at most
``buckets`` rows reach the driver), the bucket holding rank k becomes the
next bracket, and once a bracket holds few values its distinct values and
counts are fetched and the rank is read off. Passes needed grow with
log(n) / log(buckets), so a handful suffice even for trillions of rows.

Bucketing is a monotonic function of the value, so every bucket is a
contiguous value range and the bracket ``[min, max]`` of a bucket holds
exactly that bucket's values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _within(df: DataFrame, brackets: Sequence[tuple[str, float, float]]) -> DataFrame:
    """The rows with a value in any of the (column, low, high) brackets, which late passes leave few of."""
    return df.where(reduce(or_, [F.col(c).between(lo, hi) for c, lo, hi in brackets]))


@dataclass
class _Target:
    column: str
    rank: int          # 0-based rank among the non-null values
    lo: float
    hi: float
    below: int         # number of values strictly below ``lo``
    value: float | None = None


def _finish_small(df: DataFrame, targets: list[_Target], limit: int) -> None:
    """Resolve targets whose bracket is small: one job fetches the distinct
    values and counts of every such bracket (at most ``limit`` per bracket)."""
    brackets = sorted({(t.column, t.lo, t.hi) for t in targets})
    keyed = [F.when((F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi)),
                    F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("v")))
             for i, (c, lo, hi) in enumerate(brackets)]
    rows = (_within(df, brackets).select(F.explode(F.array_compact(F.array(*keyed))).alias("x"))
            .groupBy(F.col("x.k").alias("k"), F.col("x.v").alias("v")).count().collect())
    values: dict[int, list] = {}
    for row in rows:
        values.setdefault(row["k"], []).append((row["v"], row["count"]))
    for t in targets:
        seen = t.below
        for v, count in sorted(values.get(brackets.index((t.column, t.lo, t.hi)), [])):
            seen += count
            if seen > t.rank:
                t.value = float(v)
                break


def order_statistics(df: DataFrame, requests: Sequence[tuple[str, int]],
                     bounds: dict[str, tuple[float, float]],
                     buckets: int = 4096, small: int = 20000,
                     max_passes: int = 64) -> dict[tuple[str, int], float]:
    """Exact k-th smallest non-null values, for several (column, k) at once.

    ``bounds`` holds each column's (min, max) over its non-null values. All
    pending targets share every pass, and targets whose brackets coincide
    (e.g. several quantiles of one column in the first pass) share one
    histogram: one aggregate over an exploded (bracket, bucket) key.
    """
    targets = [_Target(c, k, *bounds[c], below=0) for c, k in requests]
    pending = [t for t in targets if t.value is None]
    for _ in range(max_passes):
        for t in pending:
            if t.lo == t.hi:
                t.value = float(t.lo)
        pending = [t for t in pending if t.value is None]
        if not pending:
            break
        brackets = sorted({(t.column, t.lo, t.hi) for t in pending})
        keyed = []
        for i, (c, lo, hi) in enumerate(brackets):
            v = F.col(c).cast("double")
            width = (hi - lo) / buckets
            bucket = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))
            keyed.append(F.when((v >= F.lit(lo)) & (v <= F.lit(hi)),
                                F.struct(F.lit(i).alias("t"), bucket.cast("int").alias("b"),
                                         v.alias("v"))))
        hist = (_within(df, brackets).select(F.explode(F.array_compact(F.array(*keyed))).alias("k"))
                .groupBy(F.col("k.t").alias("t"), F.col("k.b").alias("b"))
                .agg(F.count("*").alias("n"), F.min("k.v").alias("lo"), F.max("k.v").alias("hi"))
                .collect())
        per_bracket: dict[int, list] = {}
        for row in hist:
            per_bracket.setdefault(row["t"], []).append(row)
        to_fetch = []
        for t in pending:
            seen = t.below
            for row in sorted(per_bracket.get(brackets.index((t.column, t.lo, t.hi)), []),
                              key=lambda r: r["b"]):
                if seen + row["n"] > t.rank:
                    t.lo, t.hi, t.below = float(row["lo"]), float(row["hi"]), seen
                    if t.lo != t.hi and row["n"] <= small:
                        to_fetch.append(t)
                    break
                seen += row["n"]
        if to_fetch:
            _finish_small(df, to_fetch, small)
        pending = [t for t in pending if t.value is None]
    if pending:
        raise RuntimeError("order statistics did not converge")
    return {(t.column, t.rank): t.value for t in targets}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
                    ) -> dict[str, dict]:
    """Exact quantiles by linear interpolation, position p x (n - 1) from 0.

    Returns, per column, ``{"n": count, "min": .., "max": .., p: value}``; a
    column without values gives None for every statistic but n.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(F.col(c).cast("double")).alias(f"{c}__lo"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__hi")]
    stats = df.agg(*aggs).first()
    out: dict[str, dict] = {}
    requests: list[tuple[str, int]] = []
    bounds: dict[str, tuple[float, float]] = {}
    for c in columns:
        n = stats[f"{c}__n"]
        out[c] = {"n": n, "min": stats[f"{c}__lo"], "max": stats[f"{c}__hi"]}
        if n == 0:
            continue
        bounds[c] = (stats[f"{c}__lo"], stats[f"{c}__hi"])
        for p in probabilities:
            pos = p * (n - 1)
            requests += [(c, math.floor(pos)), (c, math.ceil(pos))]
    values = order_statistics(df, sorted(set(requests)), bounds) if requests else {}
    for c in columns:
        n = out[c]["n"]
        for p in probabilities:
            if n == 0:
                out[c][p] = None
                continue
            pos = p * (n - 1)
            lo_v, hi_v = values[(c, math.floor(pos))], values[(c, math.ceil(pos))]
            frac = pos - math.floor(pos)
            out[c][p] = lo_v if frac == 0 else lo_v + (hi_v - lo_v) * frac
    return out


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column, nulls ignored (mean of the two middle values)."""
    q = exact_quantiles(df, columns, [0.5])
    return {c: q[c][0.5] for c in columns}


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000
                   ) -> dict[str, float | None]:
    """Approximate medians in one pass (Greenwald-Khanna sketch, rank error <= n / accuracy).

    The result is an observed value; the sketch's memory is bounded by the
    accuracy, not by the number of rows.
    """
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                   for c in columns]).first()
    return {c: row[c] for c in columns}
