"""Ordered positions, running sums and grand-total shares.

A Spark window without ``partitionBy`` (or one partitioned by a hot key)
sends every row of the frame to a single task. The helpers here keep the work
spread out:

* ``ordered_running`` range-partitions the rows on (group, order) so a large
  group spans many slices, numbers and sums rows inside each slice, and adds
  the totals of the earlier slices of the same group (a table with one row per
  slice and group).
* ``attach_scalars`` computes one-row aggregates (grand totals, maxima) and
  adds them to every row as literals: the aggregate is a bounded single row,
  so no cross join and no single-partition window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from ledgerline.session import materialize


def ordered_running(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                    sum_cols: Sequence[str] = (), slices: int | None = None,
                    position: str = "posicion") -> DataFrame:
    """Add a 0-based ``position`` within each group and running sums ``<c>_acum``.

    ``order_cols`` must define a total order within a group (add a unique
    tie-breaker). Running sums include the current row. The sliced rows are
    checkpointed once (the offsets and the rows must see the same slicing).
    """
    spark = df.sparkSession
    n_slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (df.repartitionByRange(n_slices, *[F.col(g).asc_nulls_last() for g in group_cols], *orders)
              .withColumn("_slice", F.spark_partition_id()))
    local_w = Window.partitionBy("_slice", *group_cols).orderBy(*orders)
    local = ranged.withColumn("_local", F.row_number().over(local_w) - 1)
    frame = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sum_cols:
        local = local.withColumn(f"_run_{c}", F.sum(c).over(frame))
    # Range bounds come from sampling the input, whose row order after a
    # shuffle is not fixed; materialise once so slices and offsets agree.
    local = materialize(local)
    totals = local.groupBy("_slice", *group_cols).agg(
        F.count("*").alias("_cnt"), *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *group_cols,
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"),
        *[F.sum(f"_tot_{c}").over(earlier).alias(f"_off_{c}") for c in sum_cols])
    # The offsets table has one row per (slice, group): broadcast it when its
    # size allows, so the rows are not shuffled again to meet it.
    a, b = local.alias("_a"), offsets.alias("_b")
    cond = [F.col("_a._slice") == F.col("_b._slice")]
    cond += [F.col(f"_a.{g}").eqNullSafe(F.col(f"_b.{g}")) for g in group_cols]
    joined = a.join(b, on=cond, how="inner").select(
        "_a.*", "_b._off", *[f"_b._off_{c}" for c in sum_cols])
    out = joined.withColumn(position, F.col("_off") + F.col("_local"))
    for c in sum_cols:
        out = out.withColumn(f"{c}_acum", F.coalesce(F.col(f"_off_{c}"), F.lit(0)) + F.col(f"_run_{c}"))
    return out.drop("_slice", "_local", "_off", *[f"_run_{c}" for c in sum_cols],
                    *[f"_off_{c}" for c in sum_cols])


def attach_scalars(df: DataFrame, **aggs: Column) -> DataFrame:
    """Compute one-row aggregates of ``df`` and add them as literal columns.

    The input should be cheap to evaluate twice (aggregated or materialised).
    """
    agg = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
    row = agg.first()
    for field in agg.schema.fields:
        df = df.withColumn(field.name, F.lit(row[field.name]).cast(field.dataType))
    return df


def scalars(df: DataFrame, **aggs: Column) -> dict:
    """One-row aggregates of ``df`` as a Python dict (bounded: one row)."""
    row = df.agg(*[expr.alias(name) for name, expr in aggs.items()]).first()
    return row.asDict()
