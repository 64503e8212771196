"""Gym jobs: shop tickets, billing, visits, body metrics, nutrition, offers,
routines and meal plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions import body_mass_index, calendar_day, nutrition_targets as targets
from ledgerline.functions import offer_for_plan, visit_minutes
from ledgerline.operators.sampling import uniform_hash

_ROUND2 = "round({x}, 2)"


# --------------------------------------------------------------------------
# Shop tickets
# --------------------------------------------------------------------------

def ticket_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each ticket's line count and total from catalog prices (0 without lines).

    Lines are priced through a catalog lookup (broadcast only within the size
    limit) and pre-aggregated per ticket before meeting the ticket headers, so
    the join moves one row per ticket instead of one per line.
    """
    lines = tables.load(spark, root, "ticket_lines")
    prices = tables.load(spark, root, "productos").select("producto_id", "precio")
    priced = lines.join(prices, on="producto_id", how="left")
    per_ticket = priced.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("lineas"), F.sum(F.col("precio") * F.col("cantidad")).alias("suma"))
    tickets = tables.load(spark, root, "tickets")
    return (tickets.join(per_ticket, on="ticket_id", how="left")
            .select("ticket_id", "fecha", "id_miembro",
                    F.coalesce(F.col("lineas"), F.lit(0)).alias("lineas"),
                    F.round(F.coalesce(F.col("suma"), F.lit(0.0)), 2).alias("total")))


TICKET_TOTALS_SQL = f"""
WITH l AS (
  SELECT tl.ticket_id, count(*) AS lineas, sum(p.precio * tl.cantidad) AS suma
  FROM ticket_lines tl LEFT JOIN productos p ON tl.producto_id = p.producto_id
  GROUP BY tl.ticket_id)
SELECT t.ticket_id, t.fecha, t.id_miembro, coalesce(l.lineas, 0) AS lineas,
       {_ROUND2.format(x="coalesce(l.suma, 0.0)")} AS total
FROM tickets t LEFT JOIN l ON t.ticket_id = l.ticket_id
"""


def member_ticket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum and mean of ticket totals per member; walk-in buyers form one group."""
    return (ticket_totals(spark, root).groupBy("id_miembro").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("total").alias("suma"), F.avg("total").alias("promedio"))
        .orderBy(F.col("suma").desc(), F.col("id_miembro").asc_nulls_last()))


MEMBER_TICKET_SUMMARY_SQL = f"""
WITH t AS ({TICKET_TOTALS_SQL})
SELECT id_miembro, count(*) AS tickets, sum(total) AS suma, avg(total) AS promedio
FROM t GROUP BY id_miembro ORDER BY suma DESC, id_miembro ASC NULLS LAST
"""


# --------------------------------------------------------------------------
# Membership billing and body metrics
# --------------------------------------------------------------------------

def billing_schedule(spark: SparkSession, root: str, step_days: int = 30) -> DataFrame:
    """Expected charges: one every ``step_days`` days from start up to the end date.

    The number of candidate charges is the calendar-month difference; each
    member expands to at most that many rows (a bounded per-row explode).
    """
    m = tables.load(spark, root, "miembros")
    months = ((F.year("fecha_fin") - F.year("fecha_inicio")) * 12
              + F.month("fecha_fin") - F.month("fecha_inicio"))
    valid = (F.col("fecha_fin") >= F.col("fecha_inicio")) & (months >= 0)
    expanded = m.where(valid).select(
        "id_miembro", "fecha_inicio", "fecha_fin", "precio_mensual", "tipo_membresia",
        F.explode(F.sequence(F.lit(0), months)).alias("k"))
    due = expanded.withColumn("fecha_pago", F.date_add("fecha_inicio", F.col("k") * step_days)) \
        .where(F.col("fecha_pago") <= F.col("fecha_fin"))
    mes = (F.col("k") + 1).cast("int")
    return due.select("id_miembro", mes.alias("mes"), "fecha_pago",
                      F.col("precio_mensual").alias("monto"),
                      F.concat(F.lit("Pago "), F.col("tipo_membresia"), F.lit(" - Mes "),
                               mes.cast("string")).alias("concepto"))


BILLING_SCHEDULE_SQL = """
WITH m AS (
  SELECT *, (year(fecha_fin) - year(fecha_inicio)) * 12 + month(fecha_fin) - month(fecha_inicio) AS months
  FROM miembros),
e AS (SELECT m.*, k FROM m, range(0, 1000) r(k)
      WHERE fecha_fin >= fecha_inicio AND months >= 0 AND k <= months)
SELECT id_miembro, CAST(k + 1 AS INTEGER) AS mes, CAST(fecha_inicio + CAST(30 * k AS INTEGER) AS DATE) AS fecha_pago,
       precio_mensual AS monto,
       'Pago ' || tipo_membresia || ' - Mes ' || CAST(k + 1 AS VARCHAR) AS concepto
FROM e WHERE fecha_inicio + CAST(30 * k AS INTEGER) <= fecha_fin
"""


def member_bmi(spark: SparkSession, root: str) -> DataFrame:
    """Body-mass index of each member, rounded half up to 2."""
    return tables.load(spark, root, "miembros").select(
        "id_miembro", "peso", "altura", body_mass_index().alias("bmi"))


MEMBER_BMI_SQL = f"""
SELECT id_miembro, peso, altura,
       CASE WHEN altura IS NULL OR altura = 0 OR peso IS NULL THEN NULL
            ELSE {_ROUND2.format(x="peso / (altura * altura)")} END AS bmi
FROM miembros
"""


def nutrition_targets(spark: SparkSession, root: str) -> DataFrame:
    """Daily calorie and macro-nutrient targets per member from weight and diet."""
    m = tables.load(spark, root, "miembros").where(F.col("peso").isNotNull())
    t = targets()
    return m.select("id_miembro", "dieta", *[e.alias(n) for n, e in t.items()])


_FACTOR = ("CASE WHEN dieta = 'Hipercalórica' THEN {a} "
           "WHEN dieta IN ('Déficit Calórico', 'Keto') THEN {b} ELSE {c} END")
NUTRITION_TARGETS_SQL = f"""
SELECT id_miembro, dieta,
       CAST(floor(peso * {_FACTOR.format(a=45.0, b=25.0, c=32.0)}) AS INTEGER) AS kcal,
       {_ROUND2.format(x="peso * " + _FACTOR.format(a=2.2, b=2.0, c=1.8))} AS proteina_g,
       {_ROUND2.format(x="peso * " + _FACTOR.format(a=5.5, b=2.0, c=3.5))} AS carbohidratos_g,
       {_ROUND2.format(x="peso * " + _FACTOR.format(a=1.0, b=0.8, c=0.9))} AS grasa_g
FROM miembros WHERE peso IS NOT NULL
"""


def plan_offer_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Members per plan name as stored and the sales offer for that plan."""
    return (tables.load(spark, root, "miembros").groupBy("tipo_membresia")
            .agg(F.count(F.lit(1)).alias("miembros"))
            .withColumn("oferta", offer_for_plan("tipo_membresia")))


PLAN_OFFER_RECOMMENDATION_SQL = """
SELECT tipo_membresia, count(*) AS miembros,
       CASE WHEN lower(tipo_membresia) LIKE 'vip%' OR lower(tipo_membresia) LIKE '%premium%' THEN 'upsell'
            WHEN lower(tipo_membresia) LIKE '%bas%' OR lower(tipo_membresia) LIKE '%eco%' THEN 'promociones'
            ELSE 'ofertas mixtas' END AS oferta
FROM miembros GROUP BY tipo_membresia
"""


# --------------------------------------------------------------------------
# Visits
# --------------------------------------------------------------------------

def visit_durations(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of each visit from entry and exit clock times (exit may be next day)."""
    return tables.load(spark, root, "asistencias").select(
        "asistencia_id", "id_miembro", calendar_day("fecha").alias("dia"), "hora_entrada",
        "hora_salida", visit_minutes().alias("duracion_min"))


_SECS = ("CASE WHEN regexp_full_match({c}, '\\d{{2}}:\\d{{2}}:\\d{{2}}') "
         "AND CAST(substr({c}, 1, 2) AS INTEGER) < 24 AND CAST(substr({c}, 4, 2) AS INTEGER) < 60 "
         "AND CAST(substr({c}, 7, 2) AS INTEGER) < 60 "
         "THEN CAST(substr({c}, 1, 2) AS INTEGER) * 3600 + CAST(substr({c}, 4, 2) AS INTEGER) * 60 "
         "+ CAST(substr({c}, 7, 2) AS INTEGER) END")
VISIT_DURATIONS_SQL = f"""
WITH s AS (SELECT *, {_SECS.format(c="hora_salida")} - {_SECS.format(c="hora_entrada")} AS d
           FROM asistencias)
SELECT asistencia_id, id_miembro, CAST(fecha AS DATE) AS dia, hora_entrada, hora_salida,
       CAST(floor((CASE WHEN d < 0 THEN d + 86400 ELSE d END) / 60) AS INTEGER) AS duracion_min
FROM s
"""


def busiest_gym_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` calendar days with the most visits (earlier day first on ties)."""
    a = tables.load(spark, root, "asistencias").where(F.col("fecha").isNotNull())
    return (a.groupBy(calendar_day("fecha").alias("dia")).agg(F.count(F.lit(1)).alias("visitas"))
            .orderBy(F.col("visitas").desc(), F.col("dia").asc()).limit(k))


BUSIEST_GYM_DAYS_SQL = """
SELECT CAST(fecha AS DATE) AS dia, count(*) AS visitas FROM asistencias WHERE fecha IS NOT NULL
GROUP BY 1 ORDER BY visitas DESC, dia ASC LIMIT 10
"""


# --------------------------------------------------------------------------
# Routines and meal plans (catalog-driven)
# --------------------------------------------------------------------------

#: Session length in minutes by diet: a surplus diet trains longer.
LONG_SESSION_DIET, LONG_SESSION_MIN, SESSION_MIN = "Hipercalórica", 90, 60


def routine_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each member's weekly training: days and exercises of the template for their diet.

    Members whose diet has no template of its own get the general one, which is
    stored without a diet. Days and exercises are numbered from 1.
    """
    members = tables.load(spark, root, "miembros").select("id_miembro", "dieta")
    lines = tables.load(spark, root, "plantillas").withColumnRenamed("dieta", "plantilla").withColumn(
        "dia_semana", F.initcap("dia_semana"))
    own = lines.where(F.col("plantilla").isNotNull()).select("plantilla").distinct()
    placed = members.join(own, F.col("dieta") == F.col("plantilla"), "left")
    minutes = F.when(F.col("dieta") == LONG_SESSION_DIET, LONG_SESSION_MIN).otherwise(SESSION_MIN)
    return placed.withColumnRenamed("plantilla", "_p").join(
        lines, F.col("_p").eqNullSafe(F.col("plantilla"))).select(
        "id_miembro", "dieta", "plantilla", minutes.alias("duracion_minutos"), "dia", "dia_semana", "enfoque",
        "orden", "ejercicio", "series", "repeticiones")


ROUTINE_ASSIGNMENT_SQL = """
SELECT m.id_miembro, m.dieta, p.dieta AS plantilla,
       CASE WHEN m.dieta = 'Hipercalórica' THEN 90 ELSE 60 END AS duracion_minutos, p.dia,
       upper(left(p.dia_semana, 1)) || lower(substr(p.dia_semana, 2)) AS dia_semana, p.enfoque, p.orden,
       p.ejercicio, p.series, p.repeticiones
FROM miembros m JOIN plantillas p ON p.dieta IS NOT DISTINCT FROM
     CASE WHEN m.dieta IN (SELECT dieta FROM plantillas WHERE dieta IS NOT NULL) THEN m.dieta END
"""


#: Days of the week and meal slots of a weekly plan, in order.
WEEK_DAYS = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
MEAL_SLOTS = ["Desayuno", "Media Mañana", "Almuerzo", "Merienda", "Cena", "Post-Entreno"]


def weekly_meal_plan(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seven days of meals per member, with one recipe for each slot that matches diet and meal.

    Remarks in brackets after a recipe's diet and the case of its meal do not matter.
    Slots without a matching recipe are left out. The recipes of a diet and meal are
    numbered, and a hash of member, day, meal and seed picks one, so reruns agree.
    """
    members = tables.load(spark, root, "miembros")
    meal = F.create_map(*[F.lit(x) for s in MEAL_SLOTS for x in (s.lower(), s)])
    recipes = tables.load(spark, root, "recetas").select(
        "receta_id", "nombre", F.trim(F.regexp_replace("dieta", r"\(.*", "")).alias("dieta"),
        F.element_at(meal, F.lower("tipo_comida")).alias("tipo_comida")).where(
        "dieta is not null and tipo_comida is not null")
    slots = F.array(*[F.struct(F.lit(d).alias("dia_semana"), F.lit(i + 1).alias("orden"),
                               F.lit(s).alias("tipo_comida"))
                      for d in WEEK_DAYS for i, s in enumerate(MEAL_SLOTS)])
    numbered = recipes.withColumn(
        "_n", F.row_number().over(Window.partitionBy("dieta", "tipo_comida").orderBy("receta_id")))
    sizes = numbered.groupBy("dieta", "tipo_comida").agg(F.max("_n").alias("_opciones"))
    wanted = (members.where(F.col("dieta").isNotNull())
              .select("id_miembro", "dieta", F.explode(slots).alias("_s"))
              .select("id_miembro", "dieta", "_s.*")
              .join(sizes, on=["dieta", "tipo_comida"], how="inner"))
    pick = (F.floor(uniform_hash("id_miembro", "dia_semana", "tipo_comida", seed=seed)
                    * F.col("_opciones")) + 1).cast("int")
    chosen = wanted.withColumn("_n", pick).join(numbered, on=["dieta", "tipo_comida", "_n"])
    return chosen.select("id_miembro", "dieta", "dia_semana", "orden", "tipo_comida", "receta_id",
                         F.col("nombre").alias("receta"))


def payment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Expected monthly charges with no recorded payment for that member and month.

    The month of a payment is read from its concept (``... - Mes <n>``); paid
    (member, month) keys are de-duplicated map-side, then the schedule is
    anti-joined with them on both keys.
    """
    paid = tables.load(spark, root, "pagos").where(F.col("id_miembro").isNotNull()).select(
        "id_miembro", F.regexp_extract("concepto", r"Mes (\d+)$", 1).try_cast("int").alias("mes"))
    paid_keys = paid.where(F.col("mes").isNotNull()).distinct()
    return billing_schedule(spark, root).join(paid_keys, on=["id_miembro", "mes"], how="left_anti")


PAYMENT_GAPS_SQL = f"""
WITH s AS ({BILLING_SCHEDULE_SQL}),
p AS (SELECT id_miembro, TRY_CAST(regexp_extract(concepto, 'Mes (\\d+)$', 1) AS INTEGER) AS mes
      FROM pagos WHERE id_miembro IS NOT NULL)
SELECT * FROM s
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.id_miembro = s.id_miembro AND p.mes = s.mes)
"""


def member_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per member with recorded visits: visits, distinct visit days, mean visit
    length in minutes (visits with a valid exit) and the last visit day."""
    v = visit_durations(spark, root).where(F.col("id_miembro").isNotNull())
    return v.groupBy("id_miembro").agg(
        F.count(F.lit(1)).alias("visitas"), F.countDistinct("dia").alias("dias"),
        F.avg("duracion_min").alias("duracion_media"), F.max("dia").alias("ultima_visita"))


MEMBER_VISIT_SUMMARY_SQL = f"""
WITH v AS ({VISIT_DURATIONS_SQL})
SELECT id_miembro, count(*) AS visitas, count(DISTINCT dia) AS dias, avg(duracion_min) AS duracion_media,
       max(dia) AS ultima_visita
FROM v WHERE id_miembro IS NOT NULL GROUP BY id_miembro
"""


def gym_member_overview(spark: SparkSession, root: str) -> DataFrame:
    """One account row per member: payments, visits and shop spending.

    Each activity is reduced to a row per member before the joins, so none multiplies another.
    """
    def of_members(df: DataFrame, *measures) -> DataFrame:
        return df.where(F.col("id_miembro").isNotNull()).groupBy("id_miembro").agg(*measures)

    paid = of_members(tables.load(spark, root, "pagos"), F.count("*").alias("pagos"), F.sum("monto").alias("pagado"))
    visits = of_members(tables.load(spark, root, "asistencias"), F.count("*").alias("visitas"),
                        F.max(calendar_day("fecha")).alias("ultima_visita"))
    shop = of_members(ticket_totals(spark, root), F.count("*").alias("tickets"), F.sum("total").alias("gastado"))
    members = tables.load(spark, root, "miembros").select("id_miembro", "tipo_membresia", "estado")
    joined = members.join(paid, "id_miembro", "left").join(visits, "id_miembro", "left").join(shop, "id_miembro", "left")
    return joined.fillna({"pagos": 0, "pagado": 0.0, "visitas": 0, "tickets": 0, "gastado": 0.0})


GYM_MEMBER_OVERVIEW_SQL = f"""
WITH p AS (SELECT id_miembro, count(*) AS pagos, sum(monto) AS pagado FROM pagos GROUP BY 1),
v AS (SELECT id_miembro, count(*) AS visitas, max(CAST(fecha AS DATE)) AS ultima_visita FROM asistencias GROUP BY 1),
t AS (SELECT id_miembro, count(*) AS tickets, sum(total) AS gastado FROM ({TICKET_TOTALS_SQL}) GROUP BY 1)
SELECT m.id_miembro, tipo_membresia, estado, coalesce(pagos, 0), coalesce(pagado, 0.0), coalesce(visitas, 0),
       ultima_visita, coalesce(tickets, 0), coalesce(gastado, 0.0)
FROM miembros m LEFT JOIN p ON m.id_miembro = p.id_miembro LEFT JOIN v ON m.id_miembro = v.id_miembro
LEFT JOIN t ON m.id_miembro = t.id_miembro
"""


def shop_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together, with support, confidence both ways and lift."""
    baskets = tables.load(spark, root, "ticket_lines").where(F.col("producto_id").isNotNull()).select(
        "ticket_id", "producto_id").distinct()
    n = baskets.select("ticket_id").distinct().count()
    sold = baskets.groupBy("producto_id").agg(F.count("*").alias("veces"))
    first, second = (baskets.withColumnRenamed("producto_id", f"producto_{x}") for x in "ab")
    pairs = first.join(second, "ticket_id").where("producto_a < producto_b").groupBy(
        "producto_a", "producto_b").agg(F.count("*").alias("tickets"))
    for x in "ab":
        pairs = pairs.join(sold.select(F.col("producto_id").alias(f"producto_{x}"), F.col("veces").alias(x)),
                           f"producto_{x}")
    together = F.col("tickets")
    return pairs.select(
        "producto_a", "producto_b", "tickets", (together / n).alias("soporte"),
        (together / F.col("a")).alias("confianza_ab"), (together / F.col("b")).alias("confianza_ba"),
        (together * n / (F.col("a") * F.col("b"))).alias("lift"))


SHOP_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT ticket_id, producto_id AS p FROM ticket_lines WHERE producto_id IS NOT NULL),
s AS (SELECT p, count(*) AS c FROM b GROUP BY p), n AS (SELECT count(DISTINCT ticket_id) AS n FROM b),
j AS (SELECT x.p AS a, y.p AS b, count(*) AS t FROM b x JOIN b y ON x.ticket_id = y.ticket_id AND x.p < y.p GROUP BY 1, 2)
SELECT a, b, t, t / n, t / sa.c, t / sb.c, t * n / (sa.c * sb.c)
FROM j JOIN s sa ON a = sa.p JOIN s sb ON b = sb.p, n
"""
