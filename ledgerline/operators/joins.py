"""Joins: lookups, header/detail totals, unique appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup(df: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column, how: str = "left", defaults: dict | None = None) -> DataFrame:
    """Attach dimension attributes to fact rows (catalog lookup with fallback).

    The dimension is broadcast only within the size limit. Unmatched rows get
    null attributes, or the value given for them in ``defaults``.
    """
    out = df.join(dim, on=on, how=how)
    for col, value in (defaults or {}).items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return out


def semi_filter(df: DataFrame, keys: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Keep rows whose ``left_on`` equals some ``right_on`` of ``keys`` (null never matches)."""
    k = keys.select(F.col(right_on).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return df.join(k, F.col(left_on) == F.col("_k"), "left_semi")


def append_unique(incoming: DataFrame, existing: DataFrame | None, keys: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """Rows that a unique index on ``keys`` would admit from ``incoming``.

    Within the incoming rows one row per key is admitted: the smallest under
    the ascending sort keys ``order`` (callers encode null placement in them).
    Rows whose key already exists in ``existing`` are not admitted. Null key
    parts compare equal, as in a unique index. The choice per key is an
    aggregate (``min`` of a struct), so a key holding a large share of the rows
    is reduced map-side instead of being gathered in one task.
    """
    keys = list(keys)
    cols = incoming.columns
    key_cols = [f"_k{i}" for i in range(len(keys))]
    keyed = incoming.select(*[F.col(k).alias(kc) for k, kc in zip(keys, key_cols)],
                            F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                                     F.struct(*cols).alias("row")).alias("_m"))
    admitted = keyed.groupBy(*key_cols).agg(F.min("_m").alias("_m"))
    if existing is not None:
        taken = existing.select(*[F.col(k).alias(kc) for k, kc in zip(keys, key_cols)]).distinct()
        cond = [F.col(f"_new.{kc}").eqNullSafe(F.col(f"_old.{kc}")) for kc in key_cols]
        admitted = admitted.alias("_new").join(taken.alias("_old"), on=cond, how="left_anti")
    return admitted.select("_m.row.*")
