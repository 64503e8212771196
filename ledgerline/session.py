"""Session construction and the shared work folder.

Jobs that must store intermediate or final tables (cleaned outputs, stream
checkpoints, model files) put them under the folder that the cluster names in
``spark.checkpoint.dir``. That folder is shared by every executor, so a table
written there survives the loss of any single executor. Only when the setting
is absent (a local session, as in tests) do we create a private folder and
register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerline",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster the launcher usually provides the session; this helper is for
    local runs and tests. Timestamps in the tables carry no zone, and calendar
    days are taken in UTC, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(_LOCAL_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder already registered with the
    SparkContext). When neither is set and Spark runs in local mode, a private
    folder is created and registered; on a cluster an unset folder is an
    error, since a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, run-specific folder under the shared checkpoint folder.

    Each call returns a path that did not exist before, so a job never
    overwrites or removes output it did not create in this run.
    """
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later passes then read only the columns that they need.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several passes: the passes read
    the stored copy instead of recomputing shuffles, and a lost executor does
    not force the upstream stages to rerun.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
