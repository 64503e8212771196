"""Words and columns that the corpus operators share.

A word is a run of characters other than the space and the control characters
9 to 13. Only the letters A to Z are lower-cased, so that every engine and
locale gives the same words. ``bytes.split`` and ``bytes.lower`` do exactly
this on UTF-8 text, and the column functions below do it in Spark.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(text: Column) -> Column:
    """The text as UTF-8 bytes for Python tasks; a null text is empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def same_columns(result: DataFrame, like: DataFrame) -> DataFrame:
    """``result`` with the columns of ``like``, in that order."""
    return result.select(*[F.col(f"`{c}`") for c in like.columns])


def with_fields(rows: DataFrame, computed: Column, **names: str) -> DataFrame:
    """``rows`` with fields of the struct ``computed`` as columns, named as in ``names`` (new name: field).

    Columns with the new names are replaced; all others stay, whatever their names.
    """
    kept = [c for c in rows.columns if c not in names]
    return rows.select(F.struct("*").alias("row"), computed.alias("computed")).select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        *[F.col("computed").getField(field).alias(name) for name, field in names.items()])
