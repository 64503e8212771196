"""Sensor telemetry and login security reports (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions import is_failure
from ledgerline.operators.windows import ordered_running, scalars

#: Alert limit for temperature in degrees (strictly above alerts).
TEMPERATURE_LIMIT = 40
#: Energy limit per sensor in kWh used by the consumption report.
CONSUMPTION_LIMIT = 320.0


def sensor_stats(readings: DataFrame, key: str = "sensor", value: str = "temperatura") -> DataFrame:
    """Non-null count, mean, max, min and sample deviation per key."""
    return readings.groupBy(key).agg(
        F.count(value).alias("n"), F.avg(value).alias("media"), F.max(value).alias("maxima"),
        F.min(value).alias("minima"), F.stddev_samp(value).alias("desviacion"))


def sensor_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Temperature statistics per sensor over every stored reading."""
    return sensor_stats(tables.load(spark, root, "lecturas"))


SENSOR_STATISTICS_SQL = """
SELECT sensor, count(temperatura) AS n, avg(temperatura) AS media, max(temperatura) AS maxima,
       min(temperatura) AS minima, stddev_samp(temperatura) AS desviacion
FROM lecturas GROUP BY sensor
"""


def temperature_alerts(spark: SparkSession, root: str, limit: int = TEMPERATURE_LIMIT) -> DataFrame:
    """Readings strictly above the limit (the predicate reaches the Parquet scan)."""
    return (tables.load(spark, root, "lecturas").where(F.col("temperatura") > F.lit(limit))
            .select("lectura_id", "sensor", "ts", "temperatura"))


TEMPERATURE_ALERTS_SQL = """
SELECT lectura_id, sensor, ts, temperatura FROM lecturas WHERE temperatura > 40
"""


def sensor_consumption(spark: SparkSession, root: str, limit: float = CONSUMPTION_LIMIT) -> DataFrame:
    """Sensors whose total energy use is strictly above the limit (HAVING)."""
    return (tables.load(spark, root, "lecturas").groupBy("sensor")
            .agg(F.sum("consumo_kwh").alias("total_kwh"))
            .where(F.col("total_kwh") > F.lit(limit)))


SENSOR_CONSUMPTION_SQL = """
SELECT sensor, sum(consumo_kwh) AS total_kwh FROM lecturas GROUP BY sensor
HAVING sum(consumo_kwh) > 320
"""

# ---------------------------------------------------------------------------
# Login security
# ---------------------------------------------------------------------------

#: Failure-count thresholds: brute force above 3; risk high at 4, medium at 2.
BRUTE_FORCE_LIMIT, HIGH_RISK, MEDIUM_RISK = 3, 4, 2
#: Attempts above which a failed login is suspicious.
ATTEMPTS_LIMIT = 5


def suspicious_logins(spark: SparkSession, root: str, limit: int = ATTEMPTS_LIMIT) -> DataFrame:
    """Failed logins with more than ``limit`` attempts, columns as stored."""
    a = tables.load(spark, root, "accesos")
    return a.where(is_failure() & (F.col("intentos") > F.lit(limit)))


SUSPICIOUS_LOGINS_SQL = """
SELECT * FROM accesos WHERE upper(trim(estatus)) = 'FAIL' AND intentos > 5
"""


def failure_counts(spark: SparkSession, root: str, key: str = "usuario") -> DataFrame:
    """Failed rows per key (users without failures are absent)."""
    a = tables.load(spark, root, "accesos").where(is_failure())
    return (a.groupBy(key).agg(F.count(F.lit(1)).alias("fallos"))
            .orderBy(F.col("fallos").desc(), F.col(key).asc_nulls_last()))


FAILURE_COUNTS_SQL = """
SELECT usuario, count(*) AS fallos FROM accesos WHERE upper(trim(estatus)) = 'FAIL'
GROUP BY usuario ORDER BY fallos DESC, usuario ASC NULLS LAST
"""


def brute_force_ips(spark: SparkSession, root: str, limit: int = BRUTE_FORCE_LIMIT) -> DataFrame:
    """Addresses with more than ``limit`` failed logins over all time."""
    a = tables.load(spark, root, "accesos").where(F.col("ip").isNotNull() & is_failure())
    return a.groupBy("ip").agg(F.count(F.lit(1)).alias("fallos")).where(F.col("fallos") > F.lit(limit))


BRUTE_FORCE_IPS_SQL = """
SELECT ip, count(*) AS fallos FROM accesos
WHERE ip IS NOT NULL AND upper(trim(estatus)) = 'FAIL'
GROUP BY ip HAVING count(*) > 3
"""


def user_risk_levels(spark: SparkSession, root: str, high: int = HIGH_RISK,
                     medium: int = MEDIUM_RISK) -> DataFrame:
    """Risk tier per user from the number of failed logins."""
    a = tables.load(spark, root, "accesos").where(F.col("usuario").isNotNull() & is_failure())
    counts = a.groupBy("usuario").agg(F.count(F.lit(1)).alias("fallos"))
    riesgo = (F.when(F.col("fallos") >= F.lit(high), F.lit("ALTO"))
              .when(F.col("fallos") >= F.lit(medium), F.lit("MEDIO")).otherwise(F.lit("BAJO")))
    return counts.withColumn("riesgo", riesgo)


USER_RISK_LEVELS_SQL = """
SELECT usuario, count(*) AS fallos,
       CASE WHEN count(*) >= 4 THEN 'ALTO' WHEN count(*) >= 2 THEN 'MEDIO' ELSE 'BAJO' END AS riesgo
FROM accesos WHERE usuario IS NOT NULL AND upper(trim(estatus)) = 'FAIL'
GROUP BY usuario
"""


# ---------------------------------------------------------------------------
# Feed lateness
# ---------------------------------------------------------------------------

#: Minutes after its instant beyond which a reading counts as late.
LATE_MINUTES = 60


def late_readings(spark: SparkSession, root: str, minutes: int = LATE_MINUTES) -> DataFrame:
    """Per sensor and UTC day of the reading: how many readings arrived more than
    ``minutes`` after their instant, and the longest delay in whole minutes.

    Sizes the lateness a stream has to tolerate before dropping state.
    """
    lag = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("llegada"))
    late = tables.load(spark, root, "lecturas").withColumn("retraso", lag).where(
        F.col("retraso") > F.lit(minutes * 60_000_000))
    return late.groupBy("sensor", F.to_date("ts").alias("dia")).agg(
        F.count(F.lit(1)).alias("tardias"),
        F.floor(F.max("retraso") / F.lit(60_000_000)).cast("long").alias("retraso_max_min"))


LATE_READINGS_SQL = """
WITH l AS (SELECT sensor, CAST(ts AS DATE) AS dia, epoch_us(llegada) - epoch_us(ts) AS retraso FROM lecturas)
SELECT sensor, dia, count(*) AS tardias, CAST(floor(max(retraso) / 60000000) AS BIGINT) AS retraso_max_min
FROM l WHERE retraso > 3600000000 GROUP BY sensor, dia
"""


def sensor_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and UTC day of the reading: readings, mean temperature and
    humidity, and total energy use (nulls ignored; re-sent copies counted)."""
    return tables.load(spark, root, "lecturas").groupBy("sensor", F.to_date("ts").alias("dia")).agg(
        F.count(F.lit(1)).alias("lecturas"), F.avg("temperatura").alias("temperatura_media"),
        F.avg("humedad").alias("humedad_media"), F.sum("consumo_kwh").alias("consumo_kwh"))


SENSOR_DAILY_SUMMARY_SQL = """
SELECT sensor, CAST(ts AS DATE) AS dia, count(*) AS lecturas, avg(temperatura) AS temperatura_media,
       avg(humedad) AS humedad_media, sum(consumo_kwh) AS consumo_kwh
FROM lecturas GROUP BY 1, 2
"""


#: Readings this many sample deviations or more from their sensor's mean are anomalies.
ANOMALY_Z = 3.0


def sensor_anomalies(spark: SparkSession, root: str, z: float = ANOMALY_Z) -> DataFrame:
    """Readings whose temperature lies at least ``z`` sample deviations from their
    own sensor's mean (each sensor has its own typical temperature).

    Per-sensor mean and deviation are one aggregate (one row per sensor),
    joined back to the readings. Sensors with
    fewer than two readings or no spread have no anomalies.
    """
    readings = tables.load(spark, root, "lecturas")
    stats = readings.groupBy("sensor").agg(F.avg("temperatura").alias("media"),
                                           F.stddev_samp("temperatura").alias("desviacion"))
    joined = readings.where(F.col("temperatura").isNotNull()).join(stats, on="sensor")
    score = (F.col("temperatura") - F.col("media")) / F.col("desviacion")
    return (joined.where(F.col("desviacion") > 0).withColumn("z", score)
            .where(F.abs(F.col("z")) >= F.lit(z))
            .select("lectura_id", "sensor", "ts", "temperatura", "media", "desviacion", "z"))


SENSOR_ANOMALIES_SQL = """
WITH s AS (SELECT sensor, avg(temperatura) AS media, stddev_samp(temperatura) AS desviacion
           FROM lecturas GROUP BY sensor),
j AS (SELECT l.lectura_id, l.sensor, l.ts, l.temperatura, s.media, s.desviacion,
             (l.temperatura - s.media) / s.desviacion AS z
      FROM lecturas l JOIN s ON l.sensor = s.sensor
      WHERE l.temperatura IS NOT NULL AND s.desviacion > 0)
SELECT * FROM j WHERE abs(z) >= 3.0
"""


def login_failure_hours(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins per address and hour of day (0-23) of the attempt, to see
    when attacks concentrate. Rows without an address are left out."""
    a = tables.load(spark, root, "accesos").where(F.col("ip").isNotNull() & is_failure())
    return a.groupBy("ip", F.hour("ts").alias("hora")).agg(F.count(F.lit(1)).alias("fallos"))


LOGIN_FAILURE_HOURS_SQL = """
SELECT ip, CAST(hour(ts) AS INTEGER) AS hora, count(*) AS fallos FROM accesos
WHERE ip IS NOT NULL AND upper(trim(estatus)) = 'FAIL' GROUP BY 1, 2
"""


def success_after_failures(spark: SparkSession, root: str, most: int = BRUTE_FORCE_LIMIT) -> DataFrame:
    """Successful logins right after more than ``most`` failures of the same user.

    The number of earlier successes numbers a user's runs, each of failures and the
    success that ends them. Runs are aggregates, so a user with very many attempts
    is not gathered in one task.
    """
    status = F.upper(F.trim("estatus"))
    tries = tables.load(spark, root, "accesos").where(F.col("usuario").isNotNull() & status.isin("OK", "FAIL")).select(
        "acceso_id", "ts", "usuario", "ip", (status == "OK").cast("int").alias("exito"))
    placed = ordered_running(tries, ["usuario"], ["ts", "acceso_id"], sum_cols=["exito"])
    success = F.col("exito") == 1
    runs = placed.groupBy("usuario", (F.col("exito_acum") - F.col("exito")).alias("serie")).agg(
        F.max(F.when(success, F.struct("acceso_id", "ts", "ip"))).alias("fin"),
        F.count_if(~success).alias("fallos"), F.min(F.when(~success, F.col("ts"))).alias("desde"))
    return runs.where(F.col("fin").isNotNull() & (F.col("fallos") > most)).select(
        "fin.acceso_id", "fin.ts", "usuario", "fin.ip", "fallos", "desde")


SUCCESS_AFTER_FAILURES_SQL = """
WITH a AS (SELECT *, upper(trim(estatus)) = 'OK' AS ok FROM accesos
           WHERE usuario IS NOT NULL AND upper(trim(estatus)) IN ('OK', 'FAIL')),
r AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY usuario ORDER BY ts, acceso_id
                                                ROWS UNBOUNDED PRECEDING) - CAST(ok AS INTEGER) AS serie FROM a)
SELECT max(acceso_id) FILTER (WHERE ok), max(ts) FILTER (WHERE ok), usuario, max(ip) FILTER (WHERE ok),
       count(*) FILTER (WHERE NOT ok) AS fallos, min(ts) FILTER (WHERE NOT ok)
FROM r GROUP BY usuario, serie HAVING count(*) FILTER (WHERE ok) = 1 AND count(*) FILTER (WHERE NOT ok) > 3
"""


def sensor_silences(spark: SparkSession, root: str, days: float = 7) -> DataFrame:
    """Periods of more than ``days`` days in which a sensor measured nothing, open ones included.

    A silence lies between the last reading of one day and the first of a later one, so the
    readings are first reduced to one row per sensor and day.
    """
    readings = tables.load(spark, root, "lecturas")
    by_day = readings.groupBy("sensor", F.to_date("ts").alias("dia")).agg(
        F.min("ts").alias("primera"), F.max("ts").alias("desde"))
    last = scalars(readings, ts=F.max("ts"))["ts"]
    following = F.lead("primera").over(Window.partitionBy("sensor").orderBy("dia"))
    gaps = by_day.withColumn("hasta", following)
    end = F.coalesce("hasta", F.lit(last).cast("timestamp_ntz"))
    length = F.timestamp_diff("MICROSECOND", F.col("desde"), end) / F.lit(86400e6)
    return gaps.select("sensor", "desde", "hasta", length.alias("dias")).where(F.col("dias") > days)


SENSOR_SILENCES_SQL = """
WITH r AS (SELECT DISTINCT sensor, ts FROM lecturas),
g AS (SELECT sensor, ts AS desde, lead(ts) OVER (PARTITION BY sensor ORDER BY ts) AS hasta FROM r),
d AS (SELECT *, date_diff('microsecond', desde, coalesce(hasta, (SELECT max(ts) FROM lecturas))) / 86400e6 AS dias FROM g)
SELECT * FROM d WHERE dias > 7
"""
