"""The sales analysis table and the reports built on de-duplicated sales."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions import calendar_day, net_total, revenue
from ledgerline.operators.cleaning import deduplicate
from ledgerline.plans.sales import label_products
from ledgerline.session import stored, work_folder
from ledgerline.sources.files import write_parquet

log = logging.getLogger("ledgerline.facts")

#: Product name of sales that name none.
UNCLASSIFIED = "SIN_CLASIFICAR"
_COMPLETE = "cantidad IS NOT NULL AND precio_unitario IS NOT NULL"


def _name_key(name: str) -> Column:
    return F.lower(F.trim(name))


def sales_facts(spark: SparkSession, root: str, sales: DataFrame) -> DataFrame:
    """Complete ``sales`` with their catalog product, customer's city, day and net total."""
    catalog = tables.load(spark, root, "productos").groupBy(_name_key("nombre").alias("_clave")).agg(
        F.min_by(F.struct("producto_id", "nombre", "categoria"), "producto_id").alias("_p"))
    cities = tables.load(spark, root, "clientes").select("cliente_id", "ciudad")
    rows = sales.where(_COMPLETE).withColumn("_clave", _name_key("producto"))
    return rows.join(catalog, "_clave", "left").join(cities, "cliente_id", "left").select(
        "venta_id", calendar_day("fecha").alias("dia"), "cliente_id", "ciudad", F.col("_p.producto_id"),
        F.coalesce("_p.nombre", "producto", F.lit(UNCLASSIFIED)).alias("producto"),
        F.when(F.col("_p").isNotNull(), F.col("_p.categoria")).otherwise(F.col("categoria")).alias("categoria"),
        "cantidad", "precio_unitario", "descuento", net_total().alias("total"))


def sales_fact_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the analysis table, and beside it the sales set aside for want of a quantity or price."""
    unique = stored(deduplicate(tables.load(spark, root, "ventas")), "ventas_sin_repetir")
    path = store or work_folder(spark, "hechos_ventas")
    write_parquet(unique.where(f"NOT ({_COMPLETE})"), f"{path}/apartadas")
    write_parquet(sales_facts(spark, root, unique), f"{path}/hechos")
    log.info("sales facts and rows set aside stored at %s", path)
    return spark.read.parquet(f"{path}/hechos")


SALES_FACT_TABLE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ventas),
p AS (SELECT * FROM productos QUALIFY row_number() OVER (PARTITION BY lower(trim(nombre)) ORDER BY producto_id) = 1)
SELECT venta_id, CAST(fecha AS DATE) AS dia, d.cliente_id, c.ciudad, p.producto_id,
       coalesce(p.nombre, d.producto, 'SIN_CLASIFICAR') AS producto,
       CASE WHEN p.producto_id IS NULL THEN d.categoria ELSE p.categoria END AS categoria,
       cantidad, precio_unitario, descuento, cantidad * precio_unitario * (1 - descuento) AS total
FROM d LEFT JOIN p ON lower(trim(d.producto)) = lower(trim(p.nombre)) LEFT JOIN clientes c ON d.cliente_id = c.cliente_id
WHERE {_COMPLETE}
"""


def classified_product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Revenue summary and label per catalog product; sales without a product form a group of their own."""
    facts = sales_facts(spark, root, deduplicate(tables.load(spark, root, "ventas")))
    summary = facts.groupBy("producto").agg(
        F.count("*").alias("ventas"), F.sum("cantidad").alias("unidades"), F.sum(revenue()).alias("ingreso"),
        F.avg("precio_unitario").alias("precio_medio"))
    return label_products(summary).orderBy(F.desc("ingreso"), "producto")


CLASSIFIED_PRODUCT_SUMMARY_SQL = f"""
WITH s AS (
  SELECT producto, count(*) AS ventas, sum(cantidad) AS unidades, sum(cantidad * precio_unitario) AS ingreso,
         avg(precio_unitario) AS precio_medio
  FROM ({SALES_FACT_TABLE_SQL}) GROUP BY producto)
SELECT *, CASE WHEN ingreso = (SELECT max(ingreso) FROM s) THEN 'Estrella'
               WHEN unidades = (SELECT max(unidades) FROM s) THEN 'Alta Rotación' ELSE 'Secundario' END AS etiqueta
FROM s ORDER BY ingreso DESC, producto
"""


def customer_purchase_profile(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, revenue, last purchase and favourite category of every customer.

    Sales are first reduced per customer and category, so a customer with very many
    sales reaches the second step as a few rows.
    """
    sales = tables.load(spark, root, "ventas")
    latest = sales.agg(F.max(calendar_day("fecha"))).first()[0]
    by_category = deduplicate(sales).where("cliente_id IS NOT NULL").groupBy("cliente_id", "categoria").agg(
        F.count("*").alias("n"), F.sum(revenue()).alias("ingreso"), F.max(calendar_day("fecha")).alias("dia"))
    favourite = F.when(F.col("categoria").isNotNull(), F.struct(-F.col("n"), "categoria"))
    profile = by_category.groupBy("cliente_id").agg(
        F.sum("n").alias("compras"), F.sum("ingreso").alias("ingreso"), F.max("dia").alias("ultima_compra"),
        F.min_by("categoria", favourite).alias("categoria_favorita"))
    return tables.load(spark, root, "clientes").join(profile, "cliente_id", "left").select(
        "cliente_id", "nombre", "ciudad", F.coalesce("compras", F.lit(0)).alias("compras"),
        F.coalesce("ingreso", F.lit(0.0)).alias("ingreso"), "ultima_compra",
        F.date_diff(F.lit(latest).cast("date"), "ultima_compra").alias("dias_sin_comprar"), "categoria_favorita")


CUSTOMER_PURCHASE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM ventas),
s AS (SELECT cliente_id, count(*) AS compras, sum(cantidad * precio_unitario) AS ingreso,
             max(CAST(fecha AS DATE)) AS ultima FROM d GROUP BY cliente_id),
f AS (SELECT cliente_id, categoria FROM d WHERE categoria IS NOT NULL GROUP BY cliente_id, categoria
      QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY count(*) DESC, categoria) = 1)
SELECT c.cliente_id, nombre, ciudad, coalesce(compras, 0) AS compras, coalesce(ingreso, 0.0) AS ingreso,
       ultima AS ultima_compra, (SELECT max(CAST(fecha AS DATE)) FROM ventas) - ultima AS dias_sin_comprar,
       f.categoria AS categoria_favorita
FROM clientes c LEFT JOIN s ON c.cliente_id = s.cliente_id LEFT JOIN f ON c.cliente_id = f.cliente_id
"""


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month.

    Sales are first reduced to the months of each customer, which also drops repeated rows.
    """
    months = tables.load(spark, root, "ventas").where("cliente_id IS NOT NULL AND fecha IS NOT NULL").select(
        "cliente_id", F.trunc(calendar_day("fecha"), "month").alias("mes")).distinct()
    first = F.min("mes").over(Window.partitionBy("cliente_id"))
    bought = months.withColumn("cohorte", first).groupBy(
        "cohorte", F.months_between("mes", "cohorte").cast("int").alias("mes_n")).agg(F.count("*").alias("clientes"))
    total = F.max("clientes").over(Window.partitionBy("cohorte"))  # all of them bought in month 0
    return bought.withColumn("total", total).withColumn("retencion", F.col("clientes") / F.col("total"))


CUSTOMER_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT cliente_id, date_trunc('month', fecha)::DATE AS mes FROM ventas
           WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL),
c AS (SELECT cliente_id, min(mes) AS cohorte FROM m GROUP BY cliente_id),
t AS (SELECT cohorte, count(*) AS total FROM c GROUP BY cohorte)
SELECT cohorte, CAST(date_diff('month', cohorte, mes) AS INTEGER) AS mes_n, count(*) AS clientes,
       any_value(total) AS total, count(*) / any_value(total) AS retencion
FROM m JOIN c USING (cliente_id) JOIN t USING (cohorte) GROUP BY cohorte, mes
"""


def restock_plan(spark: SparkSession, root: str, window_days: int = 90, ahead_days: int = 30) -> DataFrame:
    """Days that each product's stock lasts at its recent pace of sale, and what the next month lacks."""
    facts = sales_facts(spark, root, deduplicate(tables.load(spark, root, "ventas")))
    sold = facts.where("producto_id IS NOT NULL AND dia IS NOT NULL").groupBy("producto_id", "dia").agg(
        F.sum("cantidad").alias("unidades"))
    # The latest day counts over all sales, also those without a catalog product.
    latest = tables.load(spark, root, "ventas").where(_COMPLETE).agg(F.max(calendar_day("fecha"))).first()[0]
    since = F.date_sub(F.lit(latest).cast("date"), window_days - 1)
    recent = sold.where(F.col("dia") >= since).groupBy("producto_id").agg(F.sum("unidades").alias("unidades"))
    units = F.coalesce("unidades", F.lit(0.0))
    return tables.load(spark, root, "productos").join(recent, "producto_id", "left").select(
        "producto_id", "nombre", "proveedor", "inventario", units.alias("unidades"),
        F.when(units > 0, F.col("inventario") / (units / window_days)).alias("dias_cobertura"),
        F.when(F.col("inventario").isNotNull(), F.greatest(
            units * ahead_days / window_days - F.col("inventario"), F.lit(0.0))).alias("faltante"))


RESTOCK_PLAN_SQL = f"""
WITH f AS ({SALES_FACT_TABLE_SQL}),
u AS (SELECT producto_id, sum(cantidad) AS unidades FROM f
      WHERE dia BETWEEN (SELECT max(dia) - 89 FROM f) AND (SELECT max(dia) FROM f) GROUP BY producto_id)
SELECT p.producto_id, nombre, proveedor, inventario, coalesce(unidades, 0.0) AS unidades,
       CASE WHEN unidades > 0 THEN inventario / (unidades / 90) END AS dias_cobertura,
       CASE WHEN inventario IS NOT NULL THEN greatest(coalesce(unidades, 0.0) / 3 - inventario, 0.0) END AS faltante
FROM productos p LEFT JOIN u ON p.producto_id = u.producto_id
"""
