"""Stored results in versions, each of which becomes valid as a whole.

A version is a folder ``<prefix><number>``. It counts from the moment that it holds
its mark, which Spark writes last. A load that fails midway leaves an unmarked folder,
and readers stay with the version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARK = "_SUCCESS"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    folder, files = _on_files(spark, path)
    return bool(files.exists(folder))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    folder, files = _on_files(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def _on_files(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def started_versions(spark: SparkSession, path: str, prefix: str = "version=") -> list[int]:
    """Numbers of all versions at ``path``, also of unfinished ones, in ascending order."""
    return sorted(int(name[len(prefix):]) for name in folder_names(spark, path) if name.startswith(prefix))


def newest_version(spark: SparkSession, path: str, prefix: str = "version=", mark: str = MARK,
                   below: int | None = None) -> int | None:
    """Number of the newest complete version (``below`` a number), or None.

    ``mark`` is the path of the mark within the version; ``{}`` in it stands for the number.
    """
    for number in reversed(started_versions(spark, path, prefix)):
        if (below is None or number < below) and path_exists(spark, f"{path}/{prefix}{number}/{mark.format(number)}"):
            return number
    return None


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path`` and read it back.

    ``df`` may read the version that it replaces; earlier versions stay.
    """
    number = max(started_versions(df.sparkSession, path), default=0) + 1
    df.write.mode("errorifexists").parquet(f"{path}/version={number}")
    return df.sparkSession.read.parquet(f"{path}/version={number}")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None."""
    number = newest_version(spark, path)
    return None if number is None else spark.read.parquet(f"{path}/version={number}")
