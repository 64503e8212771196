"""Streaming jobs: results over a feed that arrives in several files, with a
stop and restart in the middle, equal the batch answers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import streams
from ledgerline.streaming import sensors
from tests.oracle import assert_matches_sql

JOBS = {
    "history": (sensors.start_history, lambda s, out: s.read.parquet(out),
                streams.SENSOR_STREAM_HISTORY_SQL),
    "alerts": (sensors.start_alerts, lambda s, out: s.read.parquet(out), streams.STREAM_ALERTS_SQL),
    "running_stats": (sensors.start_running_stats, sensors.read_running_stats,
                      streams.STREAM_RUNNING_STATS_SQL),
    "latest": (sensors.start_latest, sensors.read_latest_readings, streams.STREAM_LATEST_SQL),
    "last_n": (sensors.start_last_n, sensors.read_last_n, streams.STREAM_LAST_N_SQL),
    "forecast": (sensors.start_forecast, sensors.read_forecast, streams.STREAM_FORECAST_SQL),
}


@pytest.fixture(scope="module")
def feed(spark, data_dir, tmp_path_factory):
    """The sf0.01 readings split into six files in arrival order."""
    src = os.path.join(data_dir, "sf0.01")
    folder = tmp_path_factory.mktemp("feed")
    staged = folder / "staged"
    (spark.read.parquet(os.path.join(src, "lecturas.parquet"))
     .repartitionByRange(6, "llegada", "lectura_id").sortWithinPartitions("llegada")
     .write.parquet(str(staged)))
    files = sorted(p for p in staged.iterdir() if p.name.endswith(".parquet"))
    return src, files


@pytest.mark.parametrize("name", list(JOBS))
def test_stream_with_restart_equals_batch(spark, feed, tmp_path, name):
    src, files = feed
    start, read, sql = JOBS[name]
    live = tmp_path / "live"
    live.mkdir()
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    for f in files[:3]:
        os.link(f, live / f.name)
    sensors.run_to_end(start(spark, str(live), out, chk, max_files_per_trigger=1))
    for f in files[3:]:
        os.link(f, live / f.name)
    sensors.run_to_end(start(spark, str(live), out, chk, max_files_per_trigger=2))
    # a third run with nothing new must not change the result
    sensors.run_to_end(start(spark, str(live), out, chk))
    assert_matches_sql(read(spark, out), src, sql, rel=1e-7)


@pytest.mark.parametrize("job,sql", [
    (streams.sensor_stream_history, streams.SENSOR_STREAM_HISTORY_SQL),
    (streams.stream_latest, streams.STREAM_LATEST_SQL),
    (streams.stream_forecast, streams.STREAM_FORECAST_SQL),
], ids=["history", "latest", "forecast"])
def test_registered_stream_jobs(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, rel=1e-7)


def test_last_n_keeps_copies_consecutive(spark, tmp_path):
    # made-up readings: one sensor, a copied reading and a late one
    rows = [(1, "s", "2025-01-01 00:00:01", 20), (2, "s", "2025-01-01 00:00:03", 21),
            (2, "s", "2025-01-01 00:00:03", 21), (3, "s", "2025-01-01 00:00:02", 22)]
    df = spark.createDataFrame(rows, "lectura_id long, sensor string, ts string, temperatura long") \
        .select("lectura_id", "sensor", F.col("ts").cast("timestamp_ntz").alias("ts"),
                F.col("ts").cast("timestamp_ntz").alias("llegada"), "temperatura",
                F.lit(None).cast("long").alias("humedad"), F.lit(None).cast("double").alias("consumo_kwh"))
    feed = tmp_path / "feed"
    df.write.parquet(str(feed))
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    sensors.run_to_end(sensors.start_last_n(spark, str(feed), out, chk, n=3))
    got = [(r["posicion"], r["lectura_id"]) for r in sensors.read_last_n(spark, out).orderBy("posicion").collect()]
    assert got == [(1, 2), (2, 2), (3, 3)]


def test_compacted_log_reads_the_same(spark, feed, tmp_path):
    src, files = feed
    live = tmp_path / "live"
    live.mkdir()
    for f in files:
        os.link(f, live / f.name)
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    sensors.run_to_end(sensors.start_latest(spark, str(live), out, chk, max_files_per_trigger=2))
    compact = str(tmp_path / "compact")
    sensors.compact_epoch_log(spark, out, ["sensor"], compact)
    before = sorted(map(tuple, sensors.read_latest_readings(spark, out).collect()))
    after = sorted(map(tuple, sensors.read_latest_readings(spark, compact).collect()))
    assert before == after


@pytest.mark.parametrize("job,sql", [
    (streams.sensor_stream_history, streams.SENSOR_STREAM_HISTORY_SQL),
    (streams.stream_alerts, streams.STREAM_ALERTS_SQL),
    (streams.stream_running_stats, streams.STREAM_RUNNING_STATS_SQL),
    (streams.stream_forecast, streams.STREAM_FORECAST_SQL),
], ids=["history", "alerts", "running_stats", "forecast"])
def test_jobs_read_a_folder_and_resume(spark, data_dir, tmp_path, job, sql):
    src, store = os.path.join(data_dir, "sf0.001"), str(tmp_path / "store")
    spark.read.parquet(f"{src}/lecturas.parquet").repartition(3).write.parquet(str(tmp_path / "lecturas.parquet"))
    for _ in range(2):
        assert_matches_sql(job(spark, str(tmp_path), store), src, sql, rel=1e-7)


def test_forecast_stream_holds_no_state(spark, feed, tmp_path):
    sensors.run_to_end(sensors.start_forecast(spark, str(feed[1][0].parent), str(tmp_path / "out"), str(tmp_path / "chk")))
    assert (tmp_path / "chk" / "offsets").exists() and not (tmp_path / "chk" / "state").exists()


def test_late_reading_renews_only_its_own_month(spark, tmp_path):
    # made-up readings: two sensors over three months, then one late reading of the second month
    first = [(i, sensor, f"2025-0{1 + i % 3}-{10 + i} 08:00:00", 20 + i) for i in range(12) for sensor in ("a", "b")]
    source, out = tmp_path / "source", str(tmp_path / "out")

    def arrive(rows):
        df = spark.createDataFrame(rows, "lectura_id long, sensor string, ts string, temperatura long")
        df.withColumn("ts", F.col("ts").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(str(source))
        sensors.run_to_end(sensors.start_forecast(spark, str(source), out, str(tmp_path / "chk")))
        return spark.read.option("basePath", f"{out}/sumas").parquet(f"{out}/sumas")

    assert arrive(first).count() == 6
    log = arrive([(99, "a", "2025-02-02 07:00:00", 35)])
    assert [(r.sensor, str(r.mes), r.n) for r in log.where("epoch = 1").collect()] == [("a", "2025-02-01", 5)]
    stored = spark.read.parquet(str(source))
    line = {r.sensor: r for r in sensors.read_forecast(spark, out).collect()}
    for sensor in "ab":
        ys = [r.temperatura for r in stored.where(F.col("sensor") == sensor).orderBy("ts", "lectura_id").collect()]
        slope, level = np.polyfit(range(len(ys)), ys, 1)
        assert (line[sensor].n, line[sensor].prediccion) == (len(ys), pytest.approx(level + slope * len(ys)))


def test_forecast_of_an_empty_feed_is_empty(spark, data_dir, tmp_path):
    readings = spark.read.parquet(os.path.join(data_dir, "sf0.001", "lecturas.parquet"))
    readings.limit(0).write.parquet(str(tmp_path / "lecturas.parquet"))
    assert streams.stream_forecast(spark, str(tmp_path)).collect() == []
