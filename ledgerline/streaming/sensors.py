"""Structured Streaming jobs over the sensor feed (``lecturas``).

Every job reads the feed folder as a file stream with the declared schema and
keeps its progress in a checkpoint, so a stopped job resumes where it left
off: no row is lost or counted twice.

Sinks:

* history and alerts are appended to Parquet folders by the file sink, whose
  commit log makes each micro-batch land exactly once;
* results that change (running statistics, latest reading, last readings, the sums
  behind the forecast) are written by ``foreachBatch`` into an epoch log: each micro-batch's changed keys go to a folder ``epoch=<id>``,
  overwritten if the batch is replayed, and readers take each key's rows from
  its latest epoch. Only changed keys are written per batch, and the log compacts itself.

``run_to_end`` drives a job with ``availableNow`` (process what has arrived,
then stop); a live deployment passes ``processingTime`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerline import tables
from ledgerline.operators.windows import ordered_running
from ledgerline.sources.versions import folder_names, newest_version

#: Alert limit in degrees: readings strictly above it alert.
ALERT_LIMIT = 40
#: Readings kept per sensor by the last-readings job.
LAST_N = 10
#: Minimum readings for a trend forecast.
MIN_FORECAST_ROWS = 5


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 of a zone-less instant (independent of the session zone)."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts)


def _from_micros(col: Column) -> Column:
    return F.timestamp_add("MICROSECOND", col, _epoch_ntz())


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """The sensor feed as a streaming DataFrame with the declared schema.

    ``source`` is a folder that receives Parquet files, a single Parquet file, or a
    pattern of either.
    """
    reader = spark.readStream.schema(tables.LECTURAS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        source = f"{source[:-1]}[t]"  # a file stream takes a single file only as a pattern
    return reader.parquet(source)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


# --------------------------------------------------------------------------
# Epoch log sink for update-mode results
# --------------------------------------------------------------------------

def epoch_log_writer(path: str, keys: Sequence[str], compact_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to an epoch log that compacts itself.

    After every ``compact_every`` batches each key's latest rows are written to
    ``path/since=<id>``, and later batches go there too, so a reader opens a bounded
    number of folders. Until that folder is complete readers use the one before it. A batch
    that is run again after a failure overwrites its own folder and nothing else. Folders
    that are no longer read stay until the owner of ``path`` removes them.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        since, folder = _log_folder(spark, path, below=epoch_id)
        batch.write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")
        if epoch_id - since >= compact_every and _log_folder(spark, path)[0] < epoch_id:
            _latest(_read_log(spark, folder), keys).drop("epoch").write.mode("overwrite").parquet(
                f"{path}/since={epoch_id}/epoch={epoch_id}")
    return write


def _log_folder(spark: SparkSession, path: str, below: int | None = None) -> tuple[int, str]:
    """The newest compaction (-1: none yet) and the folder that holds it and the batches after it."""
    since = newest_version(spark, path, "since=", mark="epoch={}/_SUCCESS", below=below)
    return (-1, path) if since is None else (since, f"{path}/since={since}")


def _read_log(spark: SparkSession, folder: str) -> DataFrame:
    epochs = [f"{folder}/{name}" for name in folder_names(spark, folder) if name.startswith("epoch=")]
    return spark.read.option("basePath", folder).parquet(*epochs)


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    newest = log.groupBy(*keys).agg(F.max("epoch").alias("epoch"))
    return log.join(newest, on=[*keys, "epoch"], how="inner")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Each key's rows from the latest epoch that wrote it."""
    return _latest(_read_log(spark, _log_folder(spark, path)[1]), keys).drop("epoch")


def compact_epoch_log(spark: SparkSession, path: str, keys: Sequence[str], out: str) -> None:
    """Copy each key's latest rows of an epoch log to the new folder ``out``, as one epoch."""
    log = _read_log(spark, _log_folder(spark, path)[1])
    top = log.agg(F.max("epoch")).first()[0]
    _latest(log, keys).drop("epoch").write.mode("errorifexists").parquet(f"{out}/epoch={top}")


def _start_epoch_log(df: DataFrame, out: str, checkpoint: str, trigger: str | None,
                     keys: Sequence[str] = ("sensor",)) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").foreachBatch(epoch_log_writer(out, keys))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def start_history(spark: SparkSession, source: str, history: str, checkpoint: str,
                  trigger: str | None = None, max_files_per_trigger: int | None = None
                  ) -> StreamingQuery:
    """Append every arriving reading to a Parquet history table."""
    stream = readings_stream(spark, source, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", history).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_alerts(spark: SparkSession, source: str, out: str, checkpoint: str,
                 limit: int = ALERT_LIMIT, trigger: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Emit one alert row per arriving reading strictly above the limit (stateless)."""
    alerts = (readings_stream(spark, source, max_files_per_trigger)
              .where(F.col("temperatura") > F.lit(limit))
              .select("lectura_id", "sensor", "ts", "temperatura"))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_running_stats(spark: SparkSession, source: str, out: str, checkpoint: str,
                        trigger: str | None = None, max_files_per_trigger: int | None = None
                        ) -> StreamingQuery:
    """Running count, sum, max and min of temperature per sensor (constant state per sensor)."""
    stats = readings_stream(spark, source, max_files_per_trigger).groupBy("sensor").agg(
        F.count("temperatura").alias("n"), F.sum("temperatura").alias("suma"),
        F.max("temperatura").alias("maxima"), F.min("temperatura").alias("minima"))
    return _start_epoch_log(stats, out, checkpoint, trigger)


def read_running_stats(spark: SparkSession, out: str) -> DataFrame:
    s = read_latest(spark, out, ["sensor"])
    return s.select("sensor", "n", F.when(F.col("n") > 0, F.col("suma") / F.col("n")).alias("media"),
                    "maxima", "minima")


def start_latest(spark: SparkSession, source: str, out: str, checkpoint: str,
                 trigger: str | None = None, max_files_per_trigger: int | None = None
                 ) -> StreamingQuery:
    """Latest reading per sensor by (ts, lectura_id): a max over a struct, so late
    rows still win when their instant is the latest."""
    latest = readings_stream(spark, source, max_files_per_trigger).groupBy("sensor").agg(
        F.max(F.struct("ts", "lectura_id", "temperatura", "humedad")).alias("r"))
    return _start_epoch_log(latest, out, checkpoint, trigger)


def read_latest_readings(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["sensor"]).select("sensor", "r.ts", "r.lectura_id",
                                                      "r.temperatura", "r.humedad")


_LAST_N_STATE = "ids array<bigint>, ts array<bigint>, temps array<bigint>, hums array<bigint>"
_LAST_N_OUT = ("sensor string, posicion int, lectura_id bigint, ts_us bigint, "
               "temperatura bigint, humedad bigint")


def _last_n_update(n: int):
    def update(key, batches, state):
        frames = [pdf[["lectura_id", "ts_us", "temperatura", "humedad"]] for pdf in batches]
        if state.exists:
            ids, ts, temps, hums = state.get
            frames.append(pd.DataFrame({"lectura_id": ids, "ts_us": ts, "temperatura": temps,
                                        "humedad": hums}))
        rows = pd.concat(frames, ignore_index=True)
        top = rows.sort_values(["ts_us", "lectura_id"], ascending=False, kind="stable").head(n)
        temps = top["temperatura"].astype("Int64")
        hums = top["humedad"].astype("Int64")
        state.update((
            [int(v) for v in top["lectura_id"]], [int(v) for v in top["ts_us"]],
            [None if pd.isna(v) else int(v) for v in temps],
            [None if pd.isna(v) else int(v) for v in hums]))
        yield pd.DataFrame({
            "sensor": key[0], "posicion": range(1, len(top) + 1),
            "lectura_id": top["lectura_id"].to_numpy(), "ts_us": top["ts_us"].to_numpy(),
            "temperatura": temps.to_numpy(), "humedad": hums.to_numpy()})
    return update


_LAST_N_ROWS = "sensor string, lectura_id bigint, ts_us bigint, temperatura bigint, humedad bigint"


def _partition_top_n(n: int):
    """Keep, within one partition, only the ``n`` latest rows of each sensor.

    Batches are folded into a running top-n, so memory stays at n rows per
    sensor plus one Arrow batch.
    """
    def reduce(batches):
        kept = None
        for pdf in batches:
            both = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
            both = both.sort_values(["sensor", "ts_us", "lectura_id"], ascending=[True, False, False],
                                    kind="stable")
            kept = both.groupby("sensor", sort=False).head(n)
        if kept is not None and len(kept):
            yield kept.astype({"temperatura": "Int64", "humedad": "Int64"})
    return reduce


def start_last_n(spark: SparkSession, source: str, out: str, checkpoint: str, n: int = LAST_N,
                 trigger: str | None = None, max_files_per_trigger: int | None = None
                 ) -> StreamingQuery:
    """The ``n`` most recent readings per sensor, held as an n-row buffer in state.

    Each partition of a micro-batch is first cut to its ``n`` latest rows per
    sensor (no shuffle), so a sensor with a large share of the feed sends at
    most n rows per partition to its stateful task. There the rows are merged
    with the sensor's buffer and the ``n`` latest by (ts, lectura_id) are kept;
    state never exceeds ``n`` rows.
    """
    feed = readings_stream(spark, source, max_files_per_trigger).select(
        "sensor", "lectura_id", _micros(F.col("ts")).alias("ts_us"), "temperatura", "humedad")
    reduced = feed.mapInPandas(_partition_top_n(n), _LAST_N_ROWS)
    top = reduced.groupBy("sensor").applyInPandasWithState(
        _last_n_update(n), _LAST_N_OUT, _LAST_N_STATE, "update", GroupStateTimeout.NoTimeout)
    return _start_epoch_log(top, out, checkpoint, trigger)


def read_last_n(spark: SparkSession, out: str) -> DataFrame:
    rows = read_latest(spark, out, ["sensor"])
    return rows.select("sensor", "posicion", "lectura_id", _from_micros(F.col("ts_us")).alias("ts"),
                       "temperatura", "humedad")


def block_sums(readings: DataFrame) -> DataFrame:
    """What a line over reading positions needs of each sensor and month (``mes``): count, sum of y and of x * y.

    Positions x start at 0 each month, so a late reading changes only its own month's sums.
    The sums are exact. A sensor with most of the readings is spread over tasks.
    """
    placed = ordered_running(readings, ["sensor", "mes"], ["ts", "lectura_id"], position="x")
    y = F.col("temperatura").cast("decimal(20,0)")
    return placed.groupBy("sensor", "mes").agg(F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(y * F.col("x")).alias("xy"))


def forecast(sums: DataFrame, min_rows: int = MIN_FORECAST_ROWS) -> DataFrame:
    """Least-squares line of temperature on position per sensor, and its next value.

    ``sums`` are those of ``block_sums``; each month's positions are moved up by the number
    of earlier readings, so no reading is sorted again.
    """
    earlier = Window.partitionBy("sensor").orderBy("mes").rowsBetween(Window.unboundedPreceding, -1)
    moved = sums.withColumn("xy", F.col("xy") + F.col("y") * F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    total = moved.groupBy("sensor").agg(*[F.sum(c).alias(c) for c in ("n", "y", "xy")]).where(F.col("n") >= min_rows)
    # Positions are 0 to n - 1, so their mean and variance follow from n.
    n = F.col("n").cast("double")
    slope = F.try_divide(6 * (2 * F.col("xy") - (F.col("n") - 1) * F.col("y")).cast("double"), n * (n * n - 1))
    return total.withColumn("pendiente", slope).select(
        "sensor", "n", "pendiente", (F.col("y").cast("double") / n - F.col("pendiente") * (n - 1) / 2).alias("intercepto"),
    ).withColumn("prediccion", F.col("intercepto") + F.col("pendiente") * F.col("n"))


def forecast_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps readings by month and the sums of each sensor's months.

    A batch renews the sums of the sensors and months that it has readings of, and reads
    only those months. A batch that is run again overwrites its own readings and sums.
    """
    history, log = f"{out}/lecturas", epoch_log_writer(f"{out}/sumas", ["sensor", "mes"])

    def write(batch: DataFrame, epoch_id: int) -> None:
        readings = batch.withColumn("mes", F.trunc("ts", "month")).withColumn("epoch", F.lit(epoch_id).cast("long"))
        readings.hint("rebalance", "mes").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "mes", "epoch").parquet(history)
        months = [f"{history}/mes={row.mes}" for row in readings.select("mes").distinct().collect()]
        held = batch.sparkSession.read.schema(readings.schema).option("basePath", history).parquet(*months or [history])
        renewed = held.where(F.col("epoch") == epoch_id).select("sensor", "mes").distinct()
        log(block_sums(held.join(renewed, ["sensor", "mes"], "left_semi")), epoch_id)
    return write


def start_forecast(spark: SparkSession, source: str, out: str, checkpoint: str,
                   trigger: str | None = None, max_files_per_trigger: int | None = None
                   ) -> StreamingQuery:
    """Keep up to date what a forecast needs of the readings; the stream holds no state."""
    feed = readings_stream(spark, source, max_files_per_trigger).where(F.col("temperatura").isNotNull())
    writer = (feed.select("sensor", "ts", "lectura_id", "temperatura").writeStream
              .foreachBatch(forecast_writer(out)).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def read_forecast(spark: SparkSession, out: str) -> DataFrame:
    return forecast(read_latest(spark, f"{out}/sumas", ["sensor", "mes"]))
