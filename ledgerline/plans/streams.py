"""Sensor streaming jobs run over a stored feed until it is consumed.

Each job streams ``lecturas`` from the data folder (a file stream: new files
dropped into a feed folder are picked up the same way), keeps its output and
checkpoint in ``store``, and returns its final result. A later call with the same
``store`` goes on where the last one stopped and processes nothing twice; without
one, a new folder under the shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.session import work_folder
from ledgerline.streaming import sensors


def _feed(root: str) -> str:
    return tables.table_path(root, "lecturas")


def sensor_stream_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append every reading to a Parquet history through a checkpointed stream."""
    base = store or work_folder(spark, "historial_lecturas")
    sensors.run_to_end(sensors.start_history(spark, _feed(root), f"{base}/out", f"{base}/chk"))
    return spark.read.parquet(f"{base}/out")


SENSOR_STREAM_HISTORY_SQL = """
SELECT lectura_id, sensor, ts, llegada, temperatura, humedad, consumo_kwh FROM lecturas
"""


def stream_alerts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Alerts for readings above 40 degrees, appended by a checkpointed stream."""
    base = store or work_folder(spark, "alertas")
    sensors.run_to_end(sensors.start_alerts(spark, _feed(root), f"{base}/out", f"{base}/chk"))
    return spark.read.parquet(f"{base}/out")


STREAM_ALERTS_SQL = "SELECT lectura_id, sensor, ts, temperatura FROM lecturas WHERE temperatura > 40"


def stream_running_stats(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Running temperature count, mean, max and min per sensor."""
    base = store or work_folder(spark, "estadisticas_continuas")
    sensors.run_to_end(sensors.start_running_stats(spark, _feed(root), f"{base}/out", f"{base}/chk"))
    return sensors.read_running_stats(spark, f"{base}/out")


STREAM_RUNNING_STATS_SQL = """
SELECT sensor, count(temperatura) AS n, avg(temperatura) AS media, max(temperatura) AS maxima,
       min(temperatura) AS minima
FROM lecturas GROUP BY sensor
"""


def stream_latest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Current reading (latest by ts, then lectura_id) of each sensor."""
    base = store or work_folder(spark, "ultima_lectura")
    sensors.run_to_end(sensors.start_latest(spark, _feed(root), f"{base}/out", f"{base}/chk"))
    return sensors.read_latest_readings(spark, f"{base}/out")


STREAM_LATEST_SQL = """
SELECT sensor, ts, lectura_id, temperatura, humedad FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY ts DESC, lectura_id DESC) AS rn
  FROM lecturas) WHERE rn = 1
"""


def stream_last_n(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The ten most recent readings of each sensor."""
    base = store or work_folder(spark, "ultimas_lecturas")
    sensors.run_to_end(sensors.start_last_n(spark, _feed(root), f"{base}/out", f"{base}/chk"))
    return sensors.read_last_n(spark, f"{base}/out")


STREAM_LAST_N_SQL = """
SELECT sensor, CAST(rn AS INTEGER) AS posicion, lectura_id, ts, temperatura, humedad FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY ts DESC, lectura_id DESC) AS rn
  FROM lecturas) WHERE rn <= 10
"""


def stream_forecast(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Next-temperature forecast per sensor from a straight line over reading position."""
    base = store or work_folder(spark, "pronostico")
    sensors.run_to_end(sensors.start_forecast(spark, _feed(root), f"{base}/out", f"{base}/chk"))
    return sensors.read_forecast(spark, f"{base}/out")


STREAM_FORECAST_SQL = """
WITH p AS (
  SELECT sensor, CAST(temperatura AS DOUBLE) AS y,
         CAST(row_number() OVER (PARTITION BY sensor ORDER BY ts, lectura_id) - 1 AS DOUBLE) AS x
  FROM lecturas WHERE temperatura IS NOT NULL)
SELECT sensor, count(*) AS n, regr_slope(y, x) AS pendiente, regr_intercept(y, x) AS intercepto,
       regr_intercept(y, x) + regr_slope(y, x) * count(*) AS prediccion
FROM p GROUP BY sensor HAVING count(*) >= 5
"""
