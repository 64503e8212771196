"""Gym reports that join activities: monthly figures, trainers' timetables and body measurements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions import body_metrics, calendar_day, clock_seconds
from ledgerline.operators.windows import ordered_running
from ledgerline.plans.gym import TICKET_TOTALS_SQL, ticket_totals
from ledgerline.session import work_folder
from ledgerline.sources.versions import replace_table

DAY = 86400


def _month(day: str | Column) -> Column:
    return F.trunc(day, "month")


def gym_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month: joins, leavers, active members, payments, visits and shop sales.

    Each activity is counted by month on its own before they meet, so none multiplies
    another. Members are active in a month if they are on its last day.
    """
    def monthly(table: DataFrame, day: Column, **figures: Column) -> DataFrame:
        return table.where(day.isNotNull()).groupBy(_month(day).alias("mes")).agg(*[f.alias(n) for n, f in figures.items()])

    members, start, end = tables.load(spark, root, "miembros"), F.col("fecha_inicio"), F.col("fecha_fin")
    rows = F.count("*")
    parts = [
        monthly(members, start, altas=rows, entran=F.count_if(end >= start)),
        monthly(members, end, bajas=rows, salen=F.count_if(end >= start),
                ultimo_dia=F.count_if((end >= start) & (end == F.last_day(end)))),
        monthly(tables.load(spark, root, "pagos"), calendar_day("fecha_pago"), pagos=rows, cuotas=F.sum("monto")),
        monthly(tables.load(spark, root, "asistencias"), calendar_day("fecha"), visitas=rows,
                visitantes=F.count_distinct("id_miembro")),
        monthly(ticket_totals(spark, root), calendar_day("fecha"), tienda=F.sum("total")),
    ]
    counts = ["altas", "entran", "bajas", "salen", "ultimo_dia", "pagos", "visitas", "visitantes"]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("mes").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("cuotas", "tienda")])
    # One row a month: a single task can run through all of them.
    so_far = Window.orderBy("mes")
    active = F.sum("entran").over(so_far) - F.sum("salen").over(so_far) + F.col("ultimo_dia")
    return months.select("mes", "altas", "bajas", active.alias("activos"), "pagos", "cuotas", "visitas", "visitantes", "tienda")


GYM_MONTHLY_REPORT_SQL = f"""
WITH t AS ({TICKET_TOTALS_SQL}),
e AS (
  SELECT date_trunc('month', fecha_inicio)::DATE AS mes, 'alta' AS k, NULL AS v FROM miembros
  UNION ALL SELECT date_trunc('month', fecha_fin)::DATE, 'baja', NULL FROM miembros
  UNION ALL SELECT date_trunc('month', fecha_pago)::DATE, 'pago', monto FROM pagos WHERE fecha_pago IS NOT NULL
  UNION ALL SELECT date_trunc('month', fecha)::DATE, 'visita', id_miembro FROM asistencias WHERE fecha IS NOT NULL
  UNION ALL SELECT date_trunc('month', fecha)::DATE, 'tienda', total FROM t)
SELECT mes, count(*) FILTER (k = 'alta') AS altas, count(*) FILTER (k = 'baja') AS bajas,
       (SELECT count(*) FROM miembros WHERE fecha_inicio <= last_day(mes) AND last_day(mes) <= fecha_fin) AS activos,
       count(*) FILTER (k = 'pago') AS pagos, coalesce(sum(v) FILTER (k = 'pago'), 0.0) AS cuotas,
       count(*) FILTER (k = 'visita') AS visitas, count(DISTINCT v) FILTER (k = 'visita') AS visitantes,
       coalesce(sum(v) FILTER (k = 'tienda'), 0.0) AS tienda
FROM e GROUP BY mes
"""


def trainer_timetable(spark: SparkSession, root: str) -> DataFrame:
    """When each training session ends, and how many of the trainer's other sessions it overlaps.

    A session overlaps those that start before it ends, without those that have ended when
    it starts. Both numbers are running counts over the trainer's starts and ends in order
    of time, so sessions are not compared in pairs. Cancelled sessions are left out.
    """
    cancelled = F.coalesce(F.lower(F.trim("estado")) == "cancelled", F.lit(False))
    begin = F.date_diff("fecha", F.lit("1970-01-01")).cast("long") * DAY + clock_seconds("hora_inicio")
    rows = tables.load(spark, root, "sesiones").where(~cancelled).withColumn("empieza", begin).withColumn(
        "acaba", F.col("empieza") + F.col("duracion_minutos") * 60)
    # At one instant ends come before starts, since sessions that only touch do not overlap.
    moments = rows.where("id_entrenador IS NOT NULL AND duracion_minutos > 0 AND acaba IS NOT NULL").select(
        "id_entrenador", "sesion_id", F.explode(F.array(
            F.struct(F.col("acaba").alias("instante"), F.lit(0).alias("inicia"), F.lit(1).alias("termina")),
            F.struct(F.col("empieza").alias("instante"), F.lit(1).alias("inicia"), F.lit(0).alias("termina")))).alias("m")).select(
        "id_entrenador", "sesion_id", "m.*")
    counted = ordered_running(moments, ["id_entrenador"], ["instante", "inicia", "sesion_id"], ["inicia", "termina"])
    clashes = counted.groupBy("sesion_id").agg(F.sum(F.when(F.col("termina") == 1, F.col("inicia_acum")).otherwise(
        -F.col("termina_acum"))).alias("n"))
    clock = F.col("acaba") % DAY
    return rows.join(clashes, "sesion_id", "left").select(
        "sesion_id", "id_entrenador", "fecha", "hora_inicio",
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("acaba") / DAY).cast("int")).alias("dia_fin"),
        F.when(F.col("acaba").isNotNull(), F.format_string(
            "%02d:%02d:%02d", F.floor(clock / 3600), F.floor(clock / 60) % 60, clock % 60)).alias("hora_fin"),
        F.coalesce(F.col("n") - 1, F.lit(0)).alias("choques"))


TRAINER_TIMETABLE_SQL = """
WITH s AS (
  SELECT *, fecha + CASE WHEN regexp_full_match(hora_inicio, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                         THEN CAST(hora_inicio AS INTERVAL) END AS a
  FROM sesiones WHERE coalesce(lower(trim(estado)), '') <> 'cancelled'),
e AS (SELECT *, a + to_minutes(duracion_minutos) AS b FROM s)
SELECT sesion_id, id_entrenador, fecha, hora_inicio, CAST(b AS DATE) AS dia_fin, strftime(b, '%H:%M:%S') AS hora_fin,
       (SELECT count(*) FROM e o WHERE o.id_entrenador = e.id_entrenador AND o.sesion_id <> e.sesion_id
                                   AND o.a < e.b AND o.b > e.a) AS choques
FROM e
"""


def body_progress_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store all body measurements with derived measures and the change since the last weighing.

    The table in ``store`` is replaced as a whole; earlier versions stay readable until then.
    """
    measured = tables.load(spark, root, "progreso")
    whole = F.col("id_miembro").isNotNull() & F.col("fecha_registro").isNotNull() & F.col("peso").isNotNull()
    before = F.lag("peso").over(Window.partitionBy("id_miembro").orderBy("fecha_registro", "progreso_id"))
    # Only weighings are put in order, so rows without a member do not gather in one task.
    changes = measured.where(whole).withColumn("cambio_peso", F.col("peso") - before).unionByName(
        measured.where(~whole).withColumn("cambio_peso", F.lit(None).cast("double")))
    heights = tables.load(spark, root, "miembros").select("id_miembro", "altura")
    rows = changes.join(heights, "id_miembro", "left").select(
        "progreso_id", "id_miembro", "fecha_registro", "peso", *[c.alias(n) for n, c in body_metrics().items()], "cambio_peso")
    return replace_table(rows, store or work_folder(spark, "progreso_completo"))


#: Halves may be rounded the other way than in Spark.
BODY_PROGRESS_HISTORY_SQL = """
WITH w AS (
  SELECT progreso_id, peso - lag(peso) OVER (PARTITION BY id_miembro ORDER BY fecha_registro, progreso_id) AS cambio
  FROM progreso WHERE id_miembro IS NOT NULL AND fecha_registro IS NOT NULL AND peso IS NOT NULL)
SELECT p.progreso_id, p.id_miembro, fecha_registro, p.peso,
       CASE WHEN altura <> 0 THEN round(p.peso / (altura * altura), 2) END AS bmi,
       round(100 - grasa_corporal - masa_muscular, 2) AS agua, round(1.2 * cintura, 2) AS cadera,
       round(0.65 * muslo, 2) AS pantorrilla, cambio AS cambio_peso
FROM progreso p LEFT JOIN miembros m ON p.id_miembro = m.id_miembro LEFT JOIN w ON p.progreso_id = w.progreso_id
"""
