"""ETL jobs: clean sales, the product catalog and customers, export comments,
and the reports that read the cleaned tables.

The cleaning jobs read with declared schemas, store the de-duplicated rows once
as Parquet in the shared checkpoint folder (each later pass reads only its own
columns of that copy instead of repeating the shuffle), and store their output
as Parquet, replacing earlier output at the target path.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions import calendar_day, net_total, stock_value
from ledgerline.operators.cleaning import (
    deduplicate,
    fill_values,
    impute_median,
    most_frequent,
    replace_sentinel,
)
from ledgerline.operators.quantiles import exact_medians
from ledgerline.operators.sampling import hash_split
from ledgerline.session import stored, work_folder
from ledgerline.sources.files import export_json, export_text, store_report, write_parquet

log = logging.getLogger("ledgerline.etl")

CLEAN_SALES_COLUMNS = ["venta_id", "fecha", "cliente_id", "producto", "categoria", "cantidad",
                       "precio_unitario", "descuento", "total"]


# --------------------------------------------------------------------------
# Sales
# --------------------------------------------------------------------------

def cleaned_sales(spark: SparkSession, root: str, exact: bool = True) -> tuple[DataFrame, dict]:
    """Cleaned sales rows and a report of what the cleaning did.

    Steps, in order: drop exact repeats (nulls equal), fill null quantity and
    unit price with their medians over the de-duplicated rows (exact, or the
    approximate one-pass sketch), truncate quantity to an integer, add the net
    total, turn the sale instant into its UTC day and drop the arrival stamp.
    """
    raw = spark.read.schema(tables.VENTAS).parquet(tables.table_path(root, "ventas"))
    unique = stored(deduplicate(raw), "ventas_sin_repetir")
    n_raw, n_unique = raw.count(), unique.count()
    filled, medians = impute_median(unique, ["cantidad", "precio_unitario"], exact=exact)
    cleaned = (filled
               .withColumn("cantidad", F.col("cantidad").cast("int"))
               .withColumn("total", net_total())
               .withColumn("fecha", calendar_day("fecha"))
               .select(*CLEAN_SALES_COLUMNS))
    report = {"repetidas_eliminadas": n_raw - n_unique, "medianas": medians}
    return cleaned, report


def clean_sales_job(spark: SparkSession, root: str, out: str | None = None,
                    exact: bool = False) -> DataFrame:
    """Clean the sales table, store it as Parquet and return the stored rows."""
    cleaned, report = cleaned_sales(spark, root, exact=exact)
    path = out or work_folder(spark, "ventas_limpias")
    write_parquet(cleaned, path)
    store_report(spark, path, **report)
    return spark.read.parquet(path)


def sales_etl(spark: SparkSession, root: str) -> DataFrame:
    """Sales cleaning with approximate medians (one pass, bounded memory)."""
    return clean_sales_job(spark, root, exact=False)


def sales_etl_exact_median(spark: SparkSession, root: str) -> DataFrame:
    """Sales cleaning with exact medians, so every cleaned value is fixed."""
    return clean_sales_job(spark, root, exact=True)


_CLEAN_SALES_SQL = """
WITH d AS (SELECT DISTINCT * FROM ventas),
m AS (SELECT median(cantidad) AS mq, median(precio_unitario) AS mp FROM d),
f AS (SELECT venta_id, fecha, cliente_id, producto, categoria,
             CAST(trunc(coalesce(cantidad, mq)) AS INTEGER) AS cantidad,
             coalesce(precio_unitario, mp) AS precio_unitario, descuento
      FROM d, m)
SELECT venta_id, CAST(fecha AS DATE) AS fecha, cliente_id, producto, categoria, cantidad,
       precio_unitario, descuento, cantidad * precio_unitario * (1 - descuento) AS total
FROM f
"""

SALES_ETL_EXACT_MEDIAN_SQL = _CLEAN_SALES_SQL


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Net total (rounded half up to 2) and rows per category of the cleaned sales."""
    cleaned, _ = cleaned_sales(spark, root, exact=True)
    return (cleaned.groupBy("categoria").agg(F.round(F.sum("total"), 2).alias("total_ventas"),
                                             F.count(F.lit(1)).alias("num_ventas"))
            .orderBy(F.col("total_ventas").desc(), F.col("categoria").asc()))


CATEGORY_SALES_SQL = f"""
WITH c AS ({_CLEAN_SALES_SQL})
SELECT categoria,
       round(sum(total), 2) AS total_ventas,
       count(*) AS num_ventas
FROM c GROUP BY categoria ORDER BY total_ventas DESC, categoria ASC
"""


def top_categories(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` categories with the largest cleaned net total (ranked 1..k)."""
    cleaned, _ = cleaned_sales(spark, root, exact=True)
    totals = (cleaned.where(F.col("categoria").isNotNull()).groupBy("categoria")
              .agg(F.sum("total").alias("total")))
    top = totals.orderBy(F.col("total").desc_nulls_last(), F.col("categoria").asc()).limit(k).collect()
    rows = [(i + 1, r["categoria"], r["total"]) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "rango int, categoria string, total double")


TOP_CATEGORIES_SQL = f"""
WITH c AS ({_CLEAN_SALES_SQL}),
t AS (SELECT categoria, sum(total) AS total FROM c WHERE categoria IS NOT NULL GROUP BY categoria)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, categoria ASC) AS INTEGER) AS rango,
       categoria, total
FROM t ORDER BY rango LIMIT 5
"""


def train_test_split(spark: SparkSession, root: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """80/20 split of the cleaned sales by a hash of the sale id and the seed.

    Cleaning drops repeated rows and changes no id, so the medians are not needed.
    """
    unique = deduplicate(tables.load(spark, root, "ventas"))
    return hash_split(unique, "venta_id", test_fraction, seed).select("venta_id", "conjunto")


# --------------------------------------------------------------------------
# Product catalog
# --------------------------------------------------------------------------

def cleaned_catalog(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    """Catalog rows with null price and stock filled by exact medians."""
    catalog = spark.read.schema(tables.PRODUCTOS).parquet(tables.table_path(root, "productos"))
    counts = catalog.agg(F.count_if(F.col("precio").isNull()).alias("precio"),
                         F.count_if(F.col("inventario").isNull()).alias("inventario")).first()
    filled, medians = impute_median(catalog, ["precio", "inventario"], exact=True)
    fills = {c: (counts[c] if medians[c] is not None else 0) for c in ("precio", "inventario")}
    return filled, {"rellenados": fills, "medianas": medians}


def product_catalog_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the catalog, store it as Parquet and return the stored rows."""
    cleaned, report = cleaned_catalog(spark, root)
    path = out or work_folder(spark, "productos_limpios")
    write_parquet(cleaned, path)
    store_report(spark, path, **report)
    return spark.read.parquet(path)


PRODUCT_CATALOG_ETL_SQL = """
WITH m AS (SELECT median(precio) AS mp, median(inventario) AS mi FROM productos)
SELECT producto_id, nombre, categoria, coalesce(precio, mp) AS precio,
       coalesce(inventario, mi) AS inventario, proveedor, fecha_alta
FROM productos, m
"""


def inventory_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Products with the highest price, stock and stock value (smallest id on ties).

    One aggregate pass: for each measure a ``min_by`` over (-measure, id)
    keeps the winning row; rows where the measure is null are ignored.
    """
    cleaned, _ = cleaned_catalog(spark, root)
    c = cleaned.withColumn("valor_inventario", stock_value())
    cols = ["producto_id", "nombre", "categoria", "precio", "inventario", "valor_inventario"]
    row = F.struct(*cols)
    best = {m: F.min_by(row, F.when(F.col(m).isNotNull(), F.struct(-F.col(m), F.col("producto_id"))))
            for m in ("precio", "inventario", "valor_inventario")}
    one = c.agg(*[e.alias(m) for m, e in best.items()])
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("medida"), F.col(m).alias("p")) for m in best])).alias("x"))
    return stacked.select("x.medida", *[F.col(f"x.p.{c}").alias(c) for c in cols])


INVENTORY_EXTREMES_SQL = f"""
WITH c AS ({PRODUCT_CATALOG_ETL_SQL}),
v AS (SELECT *, precio * inventario AS valor_inventario FROM c),
u AS (
  SELECT 'precio' AS medida, precio AS x, * FROM v
  UNION ALL SELECT 'inventario', inventario, * FROM v
  UNION ALL SELECT 'valor_inventario', valor_inventario, * FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY medida ORDER BY x DESC, producto_id ASC) AS rn
      FROM u WHERE x IS NOT NULL)
SELECT medida, producto_id, nombre, categoria, precio, inventario, valor_inventario FROM r WHERE rn = 1
"""


# --------------------------------------------------------------------------
# Customers and comments
# --------------------------------------------------------------------------

def cleaned_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with default name, placeholder email, median age and modal gender."""
    customers = spark.read.schema(tables.CLIENTES).parquet(tables.table_path(root, "clientes"))
    age = exact_medians(customers, ["edad"])["edad"]
    gender = most_frequent(customers, "genero")
    out = (customers
           .withColumn("nombre", F.coalesce(F.col("nombre"), F.lit("Desconocido")))
           .withColumn("email", replace_sentinel("email", "sin_email", "no-email@placeholder.com"))
           .withColumn("edad", F.col("edad").cast("double")))
    return fill_values(out, {"edad": age, "genero": gender})


def customer_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean customers, store them as Parquet and export UTF-8 JSON records with nulls."""
    cleaned = cleaned_customers(spark, root)
    path = out or work_folder(spark, "clientes_limpios")
    write_parquet(cleaned, f"{path}/parquet")
    stored = spark.read.parquet(f"{path}/parquet")
    export_json(stored, f"{path}/json")
    log.info("customers cleaned; stored at %s/parquet and exported to %s/json", path, path)
    return stored


CUSTOMER_ETL_SQL = """
WITH m AS (SELECT median(edad) AS me FROM clientes),
g AS (SELECT genero FROM clientes WHERE genero IS NOT NULL GROUP BY genero
      ORDER BY count(*) DESC, genero ASC LIMIT 1)
SELECT cliente_id, coalesce(nombre, 'Desconocido') AS nombre,
       CASE WHEN email IS NULL OR email = 'sin_email' THEN 'no-email@placeholder.com' ELSE email END AS email,
       ciudad, coalesce(CAST(edad AS DOUBLE), (SELECT me FROM m)) AS edad,
       coalesce(genero, (SELECT genero FROM g)) AS genero, registro
FROM clientes
"""


def comment_lines(spark: SparkSession, root: str) -> DataFrame:
    """One ``[id] name (sentiment): text`` line per comment, by comment id."""
    c = tables.load(spark, root, "comentarios")
    value = F.concat(F.lit("["), F.col("comentario_id").cast("string"), F.lit("] "),
                     F.coalesce(F.col("nombre"), F.lit("")), F.lit(" ("),
                     F.coalesce(F.col("sentimiento"), F.lit("")), F.lit("): "), F.col("texto"))
    return c.select(F.col("comentario_id"), value.alias("value"))


def comment_lines_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the comment lines as a text folder (sorted by id) and return them."""
    lines = comment_lines(spark, root).orderBy("comentario_id")
    path = out or work_folder(spark, "comentarios_txt")
    export_text(lines, path)
    log.info("comments exported to %s", path)
    return lines.select("value")


COMMENT_LINES_EXPORT_SQL = """
SELECT '[' || CAST(comentario_id AS VARCHAR) || '] ' || coalesce(nombre, '') || ' ('
       || coalesce(sentimiento, '') || '): ' || texto AS value
FROM comentarios ORDER BY comentario_id
"""
