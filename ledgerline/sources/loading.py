"""Stored tables: bulk reloads and appends that respect a unique key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import append_unique
from ledgerline.session import materialize
from ledgerline.sources.versions import newest_version, path_exists, read_table, replace_table

#: Name of the folders and column that tell a row's bucket, followed by the number of buckets.
BUCKET_OF = "cubeta_de_"


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table stored at ``path``, or None when there is no folder or an empty one.

    A damaged table is an error, so that a load never takes it for an empty one.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def unique_append(spark: SparkSession, incoming: DataFrame, path: str, keys: Sequence[str],
                  order: Sequence[Column], buckets: int = 64) -> tuple[int, int]:
    """Append to the table at ``path`` only rows a unique index on ``keys`` admits.

    The table lies in one folder per bucket of the keys' hash, and a load reads only
    buckets that its own keys fall into. A new table gets ``buckets`` of them and keeps
    that number. The admitted rows are materialised in the checkpoint folder before the
    append, so the stored rows are read completely before they are extended. A load
    that failed can be run again: rows already stored are rejected.
    Returns (admitted, rejected) counts. Read the table with ``read_unique``.
    """
    existing = read_stored(spark, path)
    bucket = f"{BUCKET_OF}{buckets}"
    typed = [F.col(k) for k in keys]
    if existing is not None:
        bucket = next((c for c in existing.columns if c.startswith(BUCKET_OF)), None)
        if bucket is None:
            raise ValueError(f"the table at {path} is not stored in buckets")
        # A number's hash depends on its type, so the stored type decides.
        typed = [F.col(k).cast(existing.schema[k].dataType) for k in keys]
    place = F.pmod(F.xxhash64(*typed), F.lit(int(bucket.removeprefix(BUCKET_OF)))).cast("int")
    n_incoming, touched = incoming.agg(F.count("*"), F.collect_set(place)).first()
    if existing is not None:
        existing = existing.where(F.col(bucket).isin(touched))
    admitted = materialize(append_unique(incoming, existing, keys, order))
    n_admitted = admitted.count()
    if n_admitted:
        admitted.withColumn(bucket, place).hint("rebalance", bucket).write.mode("append").partitionBy(bucket).parquet(path)
    return n_admitted, n_incoming - n_admitted


def read_unique(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The rows that ``unique_append`` stored at ``path``, with the columns of ``like``; none if there is no table."""
    held = read_stored(spark, path)
    return like.limit(0) if held is None else held.select(*[f"`{c}`" for c in like.columns])


def load_tables(spark: SparkSession, sources: Mapping[str, DataFrame], store: str,
                mode: str = "reset", catalogs: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Store each source table under ``store/<name>``, to be read by ``versions.read_table``.

    ``mode="reset"`` replaces what a data table held by a new version, which counts once
    it is complete: a load that fails leaves the old rows readable. ``"append"`` adds the
    source rows to the newest version. Catalog tables are stored only when absent and
    are never rewritten. Returns (tabla, filas) with the rows now stored.
    """
    if mode not in ("reset", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    for name, df in (catalogs or {}).items():
        if read_table(spark, f"{store}/{name}") is None:
            replace_table(df, f"{store}/{name}")
    counts = []
    for name, df in sources.items():
        path = f"{store}/{name}"
        held = newest_version(spark, path) if mode == "append" else None
        if held is None:
            replace_table(df, path)
        else:
            df.write.mode("append").parquet(f"{path}/version={held}")
        counts.append((name, read_table(spark, path).count()))
    return spark.createDataFrame(counts, "tabla string, filas bigint")
