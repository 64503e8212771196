"""File sources and sinks: Parquet, CSV, JSON lines, JSON arrays and text.

Readers take a declared schema so that types never depend on inference (a
sampled inference pass over 100 TB is both slow and unstable). Writers use
Spark's data source writers, which commit files per task and survive task
retries.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("ledgerline.files")

# CSV options that keep every value as written: blanks around text are
# significant, an empty unquoted field is null, and an empty string is quoted.
_CSV_KEEP = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "escape": '"',
}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> None:
    """Store a table as Parquet (``overwrite`` replaces earlier output at ``path``)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_report(spark: SparkSession, path: str, **figures: object) -> None:
    """Log what a job reports about its output at ``path`` and append it to ``<path>_informe``.

    The report holds one JSON line for each figure, with the time of the run.
    """
    log.info("%s: %s", path, figures)
    rows = spark.createDataFrame([(name, str(value)) for name, value in figures.items()],
                                 "medida string, valor string")
    rows.withColumn("momento", F.current_timestamp()).coalesce(1).write.mode("append").json(
        f"{path.rstrip('/')}_informe")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Header CSV files; with a schema, types are declared, never inferred.

    Large files are split among tasks, unless values hold line breaks (``multi_line``).
    """
    reader = spark.read.options(**_CSV_KEEP).option("multiLine", multi_line)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "true")
    return reader.csv(path)


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write header CSV files; nulls become empty fields, values keep their blanks."""
    df.write.mode(mode).options(**_CSV_KEEP).csv(path)


def export_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 JSON lines with null fields written out explicitly."""
    df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def export_text(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Write one text line per row from a string column."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files that each hold one (pretty-printed) JSON array of objects.

    Each file is parsed whole by one task (``multiLine``), files in parallel;
    a missing key reads as null.
    """
    return spark.read.schema(schema).option("multiLine", "true").option("encoding", "UTF-8").json(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType,
                   drop_id: bool = True) -> DataFrame:
    """JSON-lines exports of a document store, one document per line.

    Missing fields become null; the store's ``_id`` is dropped unless asked.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("_id", T.StringType(), True)])
    df = (spark.read.schema(full)
          .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path))
    return df.drop("_id") if drop_id else df
