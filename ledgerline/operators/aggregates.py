"""Grouped and global aggregates shared by the reports.

All are declarative ``groupBy().agg()`` plans, which Spark runs as a partial
(map-side) aggregate, one shuffle on the grouping key and a final aggregate:
a key holding a large share of the rows is pre-reduced in every task before
the shuffle, so it does not overload the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import revenue


def group_summary(df: DataFrame, key: str | Sequence[str], measures: dict[str, Column],
                  order: Sequence[Column] | None = None) -> DataFrame:
    """``groupBy(key).agg(measures)``, optionally ordered."""
    keys = [key] if isinstance(key, str) else list(key)
    out = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])
    return out.orderBy(*order) if order else out


def product_measures(quantity: str = "cantidad", price: str = "precio_unitario") -> dict[str, Column]:
    """Rows, units, revenue and plain mean price: the flagship per-product measures."""
    return {
        "filas": F.count(F.lit(1)),
        "unidades": F.sum(quantity),
        "ingreso": F.sum(revenue(quantity, price)),
        "precio_medio": F.avg(price),
    }


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "filas") -> DataFrame:
    """Rows per key combination (null keys form their own group)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicated_keys(df: DataFrame, keys: str | Sequence[str], name: str = "veces") -> DataFrame:
    """Key values held by more than one row, with their number of rows."""
    return count_by(df, keys, name).where(F.col(name) > 1)


def line_fit(y: Column, x: Column) -> dict[str, Column]:
    """Least-squares line of y on x per group, from mergeable moments.

    Slope and intercept are null when x has no variance or fewer than two
    rows; r2 (squared correlation) is null when either variable is constant.
    """
    vx, vy, cxy = F.var_pop(x), F.var_pop(y), F.covar_pop(y, x)
    slope = F.when(vx > 0, cxy / vx)
    return {
        "pendiente": slope,
        "intercepto": F.when(vx > 0, F.avg(y) - slope * F.avg(x)),
        "r2": F.when((vx > 0) & (vy > 0), cxy * cxy / (vx * vy)),
    }


def equal_width_histogram(df: DataFrame, col: str, bins: int = 20,
                          by: str | Sequence[str] | None = None) -> DataFrame:
    """Counts of ``col`` in ``bins`` equal-width bins between its global min and max.

    The bounds are one global aggregate read back as two scalars; the counts
    are a grouped aggregate on (by..., bin). The largest value lands in the
    last bin; when all values are equal everything is in bin 0. Empty bins
    are absent.
    """
    keys = [] if by is None else ([by] if isinstance(by, str) else list(by))
    values = df.select(*keys, F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    bounds = values.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    schema = ", ".join([f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys]
                       + ["bin int", "desde double", "hasta double", "filas bigint"])
    if bounds["lo"] is None:
        return df.sparkSession.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    bucket = F.lit(0) if width == 0 else F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(width)),
                                                  F.lit(bins - 1))
    counted = values.groupBy(*keys, bucket.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("filas"))
    return counted.select(*keys, "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("desde"),
                          (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hasta"), "filas")
