"""Cleaning: duplicates, nulls, imputation, sentinels and the sales preparation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import revenue
from ledgerline.operators.quantiles import approx_medians, exact_medians


def deduplicate(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal to an earlier row in every column (or in ``subset``); nulls compare equal.

    Planned as a hash aggregate on the compared columns, so a value repeated
    many times is collapsed map-side before the shuffle.
    """
    return df.dropDuplicates(list(subset) if subset else None)


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Per-column defaults for nulls."""
    return df.fillna(dict(values))


def fill_values(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls of each column by a value; a None value leaves the column as is."""
    out = df
    for col, value in values.items():
        if value is not None:
            out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))
    return out


def impute_median(df: DataFrame, cols: Sequence[str], exact: bool = True) -> tuple[DataFrame, dict]:
    """Fill nulls with each column's median (exact, or approximate in one pass).

    Returns the filled frame and the medians used. ``df`` is scanned by the
    median computation, so callers pass a materialised or cheap input.
    """
    medians = exact_medians(df, cols) if exact else approx_medians(df, cols)
    return fill_values(df, medians), medians


def most_frequent(df: DataFrame, col: str):
    """Most frequent non-null value; the smallest value wins a tie.

    Counts per distinct value are an aggregate; the winner is a top-1 over
    them, so no value list is gathered.
    """
    top = (df.where(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.col("count").desc(), F.col(col).asc()).first())
    return None if top is None else top[col]


def replace_sentinel(col: str, sentinel: str, default: str):
    """A column expression turning both null and ``sentinel`` into ``default``."""
    return F.coalesce(F.nullif(F.col(col), F.lit(sentinel)), F.lit(default))


def prepare_sales(df: DataFrame, nulls: str = "drop", quantity: str = "cantidad",
                  price: str = "precio_unitario") -> DataFrame:
    """Shared sales loader step: cast measures, apply a null policy, add revenue.

    ``nulls="drop"`` drops rows without quantity or price; ``"keep"`` keeps
    them (their revenue is null).
    """
    out = (df.withColumn(quantity, F.col(quantity).try_cast("double"))
           .withColumn(price, F.col(price).try_cast("double")))
    if nulls == "drop":
        out = drop_nulls(out, [quantity, price])
    return out.withColumn("ingreso", revenue(quantity, price))
