"""Projections, casts, filters, previews and unions.

All are plain DataFrame expressions: predicates on stored columns reach the
Parquet scan as pushed filters, and projections prune the columns read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import calendar_day, is_failure, revenue


def project(df: DataFrame, cols: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select, drop and rename columns."""
    out = df.select(*cols) if cols else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; values that do not convert become null instead of failing.

    Double to int truncates toward zero; booleans become 0/1 when cast to int.
    """
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals ``value``; ``None`` disables the filter (the "all" choice)."""
    return df if value is None else df.where(F.col(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose column is one of ``values``; an empty list keeps nothing.

    Null matches only when ``None`` is listed.
    """
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return df.where(cond)


def filter_ranges(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Rows inside every inclusive (low, high) range; a None bound is open."""
    cond = F.lit(True)
    for col, (lo, hi) in bounds.items():
        c = F.col(col)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
    return df.where(cond)


def filter_sales(df: DataFrame, products: Sequence[str] | None, price: tuple | None,
                 revenue_range: tuple | None, days: tuple | None, ts: str = "fecha") -> DataFrame:
    """Dashboard filter: product list AND inclusive price, revenue and calendar-day ranges."""
    out = df if products is None else filter_in(df, "producto", products)
    ranges: list[tuple[Column, tuple]] = []
    if price is not None:
        ranges.append((F.col("precio_unitario"), price))
    if revenue_range is not None:
        ranges.append((revenue(), revenue_range))
    if days is not None:
        ranges.append((calendar_day(ts), (F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date"))))
    cond = F.lit(True)
    for c, (lo, hi) in ranges:
        cond = cond & c.between(lo, hi)
    return out.where(cond)


def threshold_alerts(df: DataFrame, col: str = "temperatura", limit: float = 40) -> DataFrame:
    """Rows strictly above the limit (a reading equal to the limit is not an alert)."""
    return df.where(F.col(col) > F.lit(limit))


def suspicious_logins(df: DataFrame, status: str = "estatus", attempts: str = "intentos",
                      limit: int = 5) -> DataFrame:
    """Failed logins with more than ``limit`` attempts."""
    return df.where(is_failure(status) & (F.col(attempts) > F.lit(limit)))


def preview(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows under an explicit order (a top-k, not an arbitrary sample)."""
    return df.orderBy(*order).limit(n)


def append_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return df.unionByName(other)
