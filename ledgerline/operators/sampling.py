"""Reproducible sampling and splits that do not depend on partitioning.

``DataFrame.sample`` and ``randomSplit`` draw from per-partition random
streams, so the same seed picks different rows when the input is laid out
differently. Here every decision is a hash of the row (and the seed), mapped
to a uniform number in [0, 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_63 = float(2 ** 63)


def uniform_hash(*cols: Column | str, seed: int = 42) -> Column:
    """A deterministic uniform number in [0, 1) from the given columns and seed."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(*exprs, F.lit(seed))
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(_TWO_63)


def bernoulli_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42,
                     chunk: int = 100_000) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Identical rows are told apart by their occurrence number: rows are first
    counted per distinct value (a map-side combined aggregate, so a value
    repeated a billion times costs one row per task), and copy ``j`` of a
    value is kept when ``hash(value, j, seed) < fraction``. Values with many
    copies are split into chunks of ``chunk`` occurrence numbers that are
    spread over tasks before the copies are generated, so no task emits a
    whole hot group.
    """
    cols = df.columns
    counted = (df.groupBy(*cols).agg(F.count("*").alias("_copies"))
               .withColumn("_rowhash", F.xxhash64(*[F.col(c) for c in cols])))
    # Most values have few copies: generate them in place, no second shuffle.
    few = counted.where(F.col("_copies") <= chunk).withColumn(
        "_j", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    # Heavily copied values: spread chunks of occurrence numbers over tasks first.
    many = (counted.where(F.col("_copies") > chunk)
            .withColumn("_chunk", F.explode(F.sequence(
                F.lit(0).cast("long"), ((F.col("_copies") - 1) / F.lit(chunk)).cast("long"))))
            .repartition(F.col("_rowhash"), F.col("_chunk"))
            .withColumn("_j", F.explode(F.sequence(
                F.col("_chunk") * chunk + 1, F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk))))
            .drop("_chunk"))
    copies = few.unionByName(many)
    kept = copies.where(uniform_hash("_rowhash", "_j", seed=seed) < F.lit(fraction))
    return kept.select(*cols)


def hash_split(df: DataFrame, key: Sequence[str] | str, test_fraction: float = 0.2,
               seed: int = 42, label: str = "conjunto") -> DataFrame:
    """Assign each row to 'train' or 'test' by a hash of its key and the seed."""
    keys = [key] if isinstance(key, str) else list(key)
    u = uniform_hash(*keys, seed=seed)
    return df.withColumn(label, F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def weighted_split(df: DataFrame, key: Sequence[str] | str, weights: Sequence[float],
                   names: Sequence[str], seed: int = 42, label: str = "conjunto") -> DataFrame:
    """Assign each row to one of ``names`` with the given relative weights,
    by a hash of its key and the seed (reproducible, layout-independent)."""
    keys = [key] if isinstance(key, str) else list(key)
    total = float(sum(weights))
    u = uniform_hash(*keys, seed=seed)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    expr = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        expr = F.when(u < F.lit(edge), F.lit(name)).otherwise(expr)
    return df.withColumn(label, expr)


def stratified_split(df: DataFrame, key: str, label_col: str, test_fraction: float = 0.2,
                     seed: int = 42, out: str = "conjunto") -> DataFrame:
    """Hold out exactly round(test_fraction x c) rows (halves up) of each class of c rows.

    Rows are ranked within their class by a hash of (key, seed); the first
    ``round(0.2 c)`` ranks are the test rows. Class counts come from an
    aggregate, and the rank is computed over (class, hash) range slices, so a
    class holding most rows is still spread over many tasks.
    """
    from ledgerline.operators.windows import ordered_running

    with_u = df.withColumn("_u", uniform_hash(key, seed=seed))
    sizes = df.groupBy(label_col).agg(F.count("*").alias("_c"))
    ranked = ordered_running(with_u, [label_col], [F.col("_u"), F.col(key)], position="_pos")
    joined = ranked.join(sizes, on=ranked[label_col].eqNullSafe(sizes[label_col]), how="inner") \
        .drop(sizes[label_col])
    n_test = F.floor(F.col("_c") * F.lit(test_fraction) + F.lit(0.5))
    return joined.withColumn(out, F.when(F.col("_pos") < n_test, F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_u", "_c", "_pos")


def first_under(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per partition key: the smallest under ``order`` (aggregate, not a window)."""
    cols = df.columns
    m = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*cols).alias("r")))
    return df.groupBy(*partition).agg(m.alias("_m")).select("_m.r.*")

