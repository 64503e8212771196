"""Data-quality checks that report violations as rows without rejecting input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named rule on a column: ``broken`` is true for offending rows."""

    name: str
    column: str
    broken: Column


def required(name: str, col: str) -> Rule:
    """The column must be present; all other rules let nulls pass."""
    return Rule(name, col, F.col(col).isNull())


def one_of(name: str, col: str, allowed: Sequence[str]) -> Rule:
    """The value must be one of ``allowed`` (exact: case, blanks and accents matter)."""
    return Rule(name, col, ~F.col(col).isin(list(allowed)))


def max_length(name: str, col: str, limit: int) -> Rule:
    """A text must have at most ``limit`` characters."""
    return Rule(name, col, F.length(F.col(col)) > F.lit(limit))


def iso_date(name: str, col: str) -> Rule:
    """A text must be an existing date written yyyy-MM-dd and nothing else."""
    written = F.regexp_like(F.col(col), F.lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    return Rule(name, col, ~written | (F.col(col).isNotNull() & F.col(col).try_cast("date").isNull()))


def whole_number(name: str, col: str) -> Rule:
    """A number must have no fraction."""
    return Rule(name, col, F.col(col) != F.floor(F.col(col)))


def validate(df: DataFrame, key: str | Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """One row per (record, broken rule): the key, ``columna``, ``regla`` and the offending ``valor``.

    All rules are evaluated in one projection; a row breaking none produces
    nothing. Input rows are never removed from their table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    checks = F.array_compact(F.array(*[
        F.when(r.broken, F.struct(F.lit(r.column).alias("columna"), F.lit(r.name).alias("regla"),
                                 F.col(r.column).cast("string").alias("valor")))
        for r in rules]))
    return df.select(*keys, F.explode(checks).alias("_v")).select(*keys, "_v.*")
