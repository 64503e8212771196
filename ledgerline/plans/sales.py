"""Sales analytics over the ``ventas`` table (and the ``productos`` catalog).

Each job takes the Spark session and the folder holding the tables and
returns a lazy DataFrame. Reference SQL for DuckDB, over the same tables
registered as views under their names, sits beside each job that SQL can
state exactly; tests compare the two.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions import calendar_day, revenue
from ledgerline.operators.aggregates import (
    count_by,
    duplicated_keys,
    equal_width_histogram,
    line_fit,
    product_measures,
)
from ledgerline.operators.joins import semi_filter
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.operators.sampling import bernoulli_sample
from ledgerline.operators.windows import ordered_running, scalars
from ledgerline.session import materialize, work_folder
from ledgerline.sources.files import export_csv, read_csv, write_parquet

log = logging.getLogger("ledgerline.sales")


def _ventas(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "ventas")


# --------------------------------------------------------------------------
# Per-product reports
# --------------------------------------------------------------------------

def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units, revenue and mean unit price per product, highest revenue first.

    Rows without quantity or price are dropped; a null product is its own group.
    """
    v = _ventas(spark, root).where(F.col("cantidad").isNotNull() & F.col("precio_unitario").isNotNull())
    return (v.groupBy("producto").agg(*[e.alias(n) for n, e in product_measures().items()])
            .orderBy(F.col("ingreso").desc(), F.col("producto").asc_nulls_last()))


PRODUCT_SUMMARY_SQL = """
SELECT producto, count(*) AS filas, sum(cantidad) AS unidades,
       sum(cantidad * precio_unitario) AS ingreso, avg(precio_unitario) AS precio_medio
FROM ventas
WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL
GROUP BY producto
ORDER BY ingreso DESC, producto ASC NULLS LAST
"""


def label_products(summary: DataFrame) -> DataFrame:
    """Add ``etiqueta``: star ('Estrella'), fast mover ('Alta Rotación') or 'Secundario'.

    Stars hold the largest revenue; otherwise products with the most units
    are fast movers. Ties share a label. The summary is materialised once and
    its maxima are read as two scalars, so the raw table is scanned once.
    """
    summary = materialize(summary)
    top = scalars(summary, max_ingreso=F.max("ingreso"), max_unidades=F.max("unidades"))
    etiqueta = (F.when(F.col("ingreso") == F.lit(top["max_ingreso"]), F.lit("Estrella"))
                .when(F.col("unidades") == F.lit(top["max_unidades"]), F.lit("Alta Rotación"))
                .otherwise(F.lit("Secundario")))
    return summary.withColumn("etiqueta", etiqueta)


def product_labels(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and label per product as named in the sales."""
    return label_products(product_summary(spark, root).select("producto", "ingreso", "unidades"))


PRODUCT_LABELS_SQL = """
WITH s AS (
  SELECT producto, sum(cantidad * precio_unitario) AS ingreso, sum(cantidad) AS unidades
  FROM ventas WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL
  GROUP BY producto)
SELECT producto, ingreso, unidades,
       CASE WHEN ingreso = (SELECT max(ingreso) FROM s) THEN 'Estrella'
            WHEN unidades = (SELECT max(unidades) FROM s) THEN 'Alta Rotación'
            ELSE 'Secundario' END AS etiqueta
FROM s
"""


def volume_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units, mean price and rows per product with document-store null rules.

    A sum over only nulls is 0 (not null); the mean ignores nulls.
    """
    return (_ventas(spark, root).groupBy("producto").agg(
        F.coalesce(F.sum("cantidad"), F.lit(0.0)).alias("unidades"),
        F.avg("precio_unitario").alias("precio_medio"),
        F.count(F.lit(1)).alias("filas"))
        .orderBy(F.col("unidades").desc(), F.col("producto").asc_nulls_last()))


VOLUME_BY_PRODUCT_SQL = """
SELECT producto, coalesce(sum(cantidad), 0.0) AS unidades, avg(precio_unitario) AS precio_medio,
       count(*) AS filas
FROM ventas GROUP BY producto
ORDER BY unidades DESC, producto ASC NULLS LAST
"""


def valid_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-product units, mean price, rows and revenue over fully present sales."""
    v = _ventas(spark, root).where(F.col("producto").isNotNull() & F.col("precio_unitario").isNotNull()
                                   & F.col("cantidad").isNotNull())
    return (v.groupBy("producto").agg(
        F.sum("cantidad").alias("unidades"), F.avg("precio_unitario").alias("precio_medio"),
        F.count(F.lit(1)).alias("filas"), F.sum(revenue()).alias("ingreso"))
        .orderBy(F.col("unidades").desc(), F.col("producto").asc()))


VALID_SALES_SUMMARY_SQL = """
SELECT producto, sum(cantidad) AS unidades, avg(precio_unitario) AS precio_medio,
       count(*) AS filas, sum(cantidad * precio_unitario) AS ingreso
FROM ventas
WHERE producto IS NOT NULL AND precio_unitario IS NOT NULL AND cantidad IS NOT NULL
GROUP BY producto ORDER BY unidades DESC, producto ASC
"""


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Units, mean price and revenue per product on uncleaned rows."""
    return (_ventas(spark, root).groupBy("producto").agg(
        F.sum("cantidad").alias("unidades"), F.avg("precio_unitario").alias("precio_medio"),
        F.sum(revenue()).alias("ingreso"))
        .orderBy(F.col("ingreso").desc_nulls_last(), F.col("producto").asc_nulls_last()))


REVENUE_REPORT_SQL = """
SELECT producto, sum(cantidad) AS unidades, avg(precio_unitario) AS precio_medio,
       sum(cantidad * precio_unitario) AS ingreso
FROM ventas GROUP BY producto
ORDER BY ingreso DESC NULLS LAST, producto ASC NULLS LAST
"""


def export_revenue_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the revenue report as a header CSV folder and return it read back.

    The export is the job's product; reading it back with the report's schema
    proves the file round-trips (nulls, blanks in names, doubles).
    """
    report = revenue_report(spark, root)
    path = out or work_folder(spark, "revenue_report")
    export_csv(report, path)
    log.info("revenue report exported to %s", path)
    return read_csv(spark, path, report.schema).orderBy(
        F.col("ingreso").desc_nulls_last(), F.col("producto").asc_nulls_last())


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product (rows with quantity and price), highest first."""
    v = _ventas(spark, root).where(F.col("cantidad").isNotNull() & F.col("precio_unitario").isNotNull())
    return (v.groupBy("producto").agg(F.sum(revenue()).alias("ingreso"))
            .orderBy(F.col("ingreso").desc(), F.col("producto").asc_nulls_last()))


REVENUE_BY_PRODUCT_SQL = """
SELECT producto, sum(cantidad * precio_unitario) AS ingreso FROM ventas
WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL
GROUP BY producto ORDER BY ingreso DESC, producto ASC NULLS LAST
"""


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product names (null included) with their row counts: filter values."""
    return count_by(_ventas(spark, root), "producto")


DISTINCT_PRODUCTS_SQL = "SELECT producto, count(*) AS filas FROM ventas GROUP BY producto"


def price_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of revenue on unit price for each product."""
    v = _ventas(spark, root).where(F.col("producto").isNotNull() & F.col("cantidad").isNotNull()
                                   & F.col("precio_unitario").isNotNull())
    fit = line_fit(revenue(), F.col("precio_unitario"))
    return v.groupBy("producto").agg(F.count(F.lit(1)).alias("n"),
                                     *[e.alias(n) for n, e in fit.items()])


PRICE_REVENUE_TREND_SQL = """
SELECT producto, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) END AS pendiente,
       CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(y, x) / var_pop(x) * avg(x) END AS intercepto,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(y, x) * covar_pop(y, x) / (var_pop(x) * var_pop(y)) END AS r2
FROM (SELECT producto, precio_unitario AS x, cantidad * precio_unitario AS y FROM ventas
      WHERE producto IS NOT NULL AND cantidad IS NOT NULL AND precio_unitario IS NOT NULL)
GROUP BY producto
"""


def duplicate_sale_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sale ids stored more than once, with their number of rows."""
    return duplicated_keys(_ventas(spark, root), "venta_id")


DUPLICATE_SALE_IDS_SQL = """
SELECT venta_id, count(*) AS veces FROM ventas GROUP BY venta_id HAVING count(*) > 1
"""


# --------------------------------------------------------------------------
# Time, bounds and distribution
# --------------------------------------------------------------------------

def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and rows per UTC calendar day of the sale, in date order."""
    v = _ventas(spark, root).where(F.col("fecha").isNotNull())
    return (v.groupBy(calendar_day("fecha").alias("dia"))
            .agg(F.sum(revenue()).alias("ingreso"), F.count(F.lit(1)).alias("filas"))
            .orderBy("dia"))


DAILY_REVENUE_SQL = """
SELECT CAST(fecha AS DATE) AS dia, sum(cantidad * precio_unitario) AS ingreso, count(*) AS filas
FROM ventas WHERE fecha IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def sales_filter_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Global bounds of unit price, revenue and sale day, in one aggregate."""
    v = _ventas(spark, root)
    day = calendar_day("fecha")
    return v.agg(F.min("precio_unitario").alias("precio_min"), F.max("precio_unitario").alias("precio_max"),
                 F.min(revenue()).alias("ingreso_min"), F.max(revenue()).alias("ingreso_max"),
                 F.min(day).alias("dia_min"), F.max(day).alias("dia_max"))


SALES_FILTER_BOUNDS_SQL = """
SELECT min(precio_unitario) AS precio_min, max(precio_unitario) AS precio_max,
       min(cantidad * precio_unitario) AS ingreso_min, max(cantidad * precio_unitario) AS ingreso_max,
       min(CAST(fecha AS DATE)) AS dia_min, max(CAST(fecha AS DATE)) AS dia_max
FROM ventas
"""


def revenue_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Sale revenue in ``bins`` equal-width bins between its minimum and maximum.

    The bounds are one aggregate (a single row read as scalars); the bins are a
    second, fully distributed aggregate. Empty bins are absent.
    """
    ing = _ventas(spark, root).select(revenue().alias("ingreso"))
    return equal_width_histogram(ing, "ingreso", bins).orderBy("bin")


def product_revenue_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Sale revenue per product over bins that all products share."""
    ing = _ventas(spark, root).select("producto", revenue().alias("ingreso"))
    return equal_width_histogram(ing, "ingreso", bins, by="producto")


REVENUE_HISTOGRAM_SQL = """
WITH x AS (SELECT cantidad * precio_unitario AS x FROM ventas
           WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL),
b AS (SELECT min(x) AS lo, (max(x) - min(x)) / 20 AS w FROM x)
SELECT CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), 19) END AS INTEGER) AS bin,
       any_value(lo) + CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), 19) END AS INTEGER) * any_value(w) AS desde,
       any_value(lo) + (CAST(CASE WHEN w = 0 THEN 0 ELSE least(floor((x - lo) / w), 19) END AS INTEGER) + 1) * any_value(w) AS hasta,
       count(*) AS filas
FROM x, b GROUP BY 1 ORDER BY 1
"""


def sales_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of quantity,
    unit price and revenue, rounded half up to 2.

    Moments come from one aggregate; quartiles are exact order statistics found
    by distributed histogram refinement, never by sorting a whole column.
    """
    v = _ventas(spark, root).select("cantidad", "precio_unitario", revenue().alias("ingreso"))
    variables = ["cantidad", "precio_unitario", "ingreso"]
    moments = scalars(v, **{f"{c}__{k}": fn(c) for c in variables
                            for k, fn in (("media", F.avg), ("desviacion", F.stddev_samp))})
    q = exact_quantiles(v, variables, [0.25, 0.5, 0.75])
    rows = [(c, q[c]["n"], moments[f"{c}__media"], moments[f"{c}__desviacion"],
             q[c]["min"], q[c][0.25], q[c][0.5], q[c][0.75], q[c]["max"]) for c in variables]
    schema = ("variable string, n bigint, media double, desviacion double, minimo double, "
              "q1 double, mediana double, q3 double, maximo double")
    stats = spark.createDataFrame(rows, schema)
    return stats.select("variable", "n", *[F.round(c, 2).alias(c) for c in stats.columns[2:]])


SALES_DESCRIBE_SQL = """
WITH v AS (SELECT cantidad, precio_unitario, cantidad * precio_unitario AS ingreso FROM ventas),
long AS (
  SELECT 'cantidad' AS variable, cantidad AS x FROM v
  UNION ALL SELECT 'precio_unitario', precio_unitario FROM v
  UNION ALL SELECT 'ingreso', ingreso FROM v)
SELECT variable, count(x) AS n,
  round(avg(x), 2) AS media,
  round(stddev_samp(x), 2) AS desviacion,
  round(min(x), 2) AS minimo,
  round(quantile_cont(x, 0.25), 2) AS q1,
  round(quantile_cont(x, 0.5), 2) AS mediana,
  round(quantile_cont(x, 0.75), 2) AS q3,
  round(max(x), 2) AS maximo
FROM long GROUP BY variable
"""


# --------------------------------------------------------------------------
# Pareto
# --------------------------------------------------------------------------

def pareto_products(spark: SparkSession, root: str, cutoff: float = 0.8) -> DataFrame:
    """Each product's revenue share, running share and Pareto membership.

    Products are ranked by revenue (ties by name); the running sum is computed
    over range slices of the ranking plus per-slice offsets, so no single task
    holds all products. The product that crosses the cutoff is outside the set.
    """
    v = _ventas(spark, root).where(F.col("producto").isNotNull() & F.col("cantidad").isNotNull()
                                   & F.col("precio_unitario").isNotNull())
    per_product = materialize(v.groupBy("producto").agg(F.sum(revenue()).alias("ingreso")))
    total = scalars(per_product, total=F.sum("ingreso"))["total"]
    ranked = ordered_running(per_product.withColumn("_g", F.lit(0)), ["_g"],
                             [F.col("ingreso").desc(), F.col("producto").asc()],
                             sum_cols=["ingreso"], position="_pos")
    t = F.lit(total).cast("double")
    share = F.when(t != 0, F.col("ingreso") / t)
    acum = F.when(t != 0, F.col("ingreso_acum") / t)
    return ranked.select(
        "producto", (F.col("_pos") + 1).cast("long").alias("orden"), "ingreso",
        share.alias("participacion"), acum.alias("acumulado"),
        F.coalesce(acum <= F.lit(cutoff), F.lit(False)).alias("en_pareto")).orderBy("orden")


PARETO_PRODUCTS_SQL = """
WITH p AS (
  SELECT producto, sum(cantidad * precio_unitario) AS ingreso FROM ventas
  WHERE producto IS NOT NULL AND cantidad IS NOT NULL AND precio_unitario IS NOT NULL
  GROUP BY producto),
r AS (
  SELECT producto, ingreso,
         row_number() OVER (ORDER BY ingreso DESC, producto ASC) AS orden,
         sum(ingreso) OVER (ORDER BY ingreso DESC, producto ASC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(ingreso) OVER () AS total
  FROM p)
SELECT producto, orden, ingreso,
       CASE WHEN total <> 0 THEN ingreso / total END AS participacion,
       CASE WHEN total <> 0 THEN run / total END AS acumulado,
       coalesce(CASE WHEN total <> 0 THEN run / total END <= 0.8, false) AS en_pareto
FROM r ORDER BY orden
"""


# --------------------------------------------------------------------------
# Dashboard filters
# --------------------------------------------------------------------------

@dataclass
class SalesFilters:
    """Inclusive dashboard filters. ``category`` selects the product list from
    the catalog (exact names); ``None`` bounds disable a range."""

    category: str | None = "Electrónica"
    price: tuple[float, float] | None = (100.0, 5000.0)
    revenue: tuple[float, float] | None = (1000.0, 50000.0)
    days: tuple[str, str] | None = ("2025-03-01", "2025-08-31")
    extra: dict = field(default_factory=dict)


def filtered_sales(spark: SparkSession, root: str, filters: SalesFilters | None = None) -> DataFrame:
    """Sales rows passing the product, price, revenue and day filters.

    Range predicates on stored columns reach the Parquet scan; the product list
    is a semi join against the catalog, broadcast only when its size allows.
    """
    f = filters or SalesFilters()
    v = _ventas(spark, root).withColumn("ingreso", revenue())
    cond = F.lit(True)
    if f.price is not None:
        cond = cond & F.col("precio_unitario").between(*f.price)
    if f.revenue is not None:
        cond = cond & F.col("ingreso").between(*f.revenue)
    if f.days is not None:
        cond = cond & calendar_day("fecha").between(F.lit(f.days[0]).cast("date"),
                                                    F.lit(f.days[1]).cast("date"))
    v = v.where(cond)
    if f.category is not None:
        catalog = tables.load(spark, root, "productos").where(F.col("categoria") == F.lit(f.category))
        v = semi_filter(v, catalog, "producto", "nombre")
    return v


def filtered_sales_kpis(spark: SparkSession, root: str, filters: SalesFilters | None = None) -> DataFrame:
    """Rows, total and mean revenue of the filtered sales (one row)."""
    return filtered_sales(spark, root, filters).agg(
        F.count(F.lit(1)).alias("filas"), F.sum("ingreso").alias("ingreso_total"),
        F.avg("ingreso").alias("ingreso_medio"))


_FILTER_SQL = """
  SELECT *, cantidad * precio_unitario AS ingreso FROM ventas
  WHERE producto IN (SELECT nombre FROM productos WHERE categoria = 'Electrónica')
    AND precio_unitario BETWEEN 100 AND 5000
    AND cantidad * precio_unitario BETWEEN 1000 AND 50000
    AND CAST(fecha AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-08-31'
"""

FILTERED_SALES_KPIS_SQL = f"""
WITH f AS ({_FILTER_SQL})
SELECT count(*) AS filas, sum(ingreso) AS ingreso_total, avg(ingreso) AS ingreso_medio FROM f
"""


def filtered_product_summary(spark: SparkSession, root: str, filters: SalesFilters | None = None,
                             store: str | None = None) -> DataFrame:
    """Per-product rows, units, revenue and mean price of the filtered sales.

    The daily revenue of the same rows is stored as a table in ``store``, for the chart beside it.
    """
    write_parquet(filtered_daily_revenue(spark, root, filters), store or work_folder(spark, "ingreso_diario"))
    return (filtered_sales(spark, root, filters).groupBy("producto").agg(
        F.count(F.lit(1)).alias("filas"), F.sum("cantidad").alias("unidades"),
        F.sum("ingreso").alias("ingreso"), F.avg("precio_unitario").alias("precio_medio"))
        .orderBy(F.col("ingreso").desc(), F.col("producto").asc()))


def filtered_daily_revenue(spark: SparkSession, root: str,
                           filters: SalesFilters | None = None) -> DataFrame:
    """Daily revenue and rows of the filtered sales, in date order."""
    return (filtered_sales(spark, root, filters).groupBy(calendar_day("fecha").alias("dia"))
            .agg(F.sum("ingreso").alias("ingreso"), F.count(F.lit(1)).alias("filas")).orderBy("dia"))


FILTERED_DAILY_REVENUE_SQL = f"""
WITH f AS ({_FILTER_SQL})
SELECT CAST(fecha AS DATE) AS dia, sum(ingreso) AS ingreso, count(*) AS filas FROM f GROUP BY 1 ORDER BY 1
"""

FILTERED_PRODUCT_SUMMARY_SQL = f"""
WITH f AS ({_FILTER_SQL})
SELECT producto, count(*) AS filas, sum(cantidad) AS unidades, sum(ingreso) AS ingreso,
       avg(precio_unitario) AS precio_medio
FROM f GROUP BY producto ORDER BY ingreso DESC, producto ASC
"""


# --------------------------------------------------------------------------
# Sampling and profile
# --------------------------------------------------------------------------

def sample_sales(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of sales rows, independent of partitioning."""
    return bernoulli_sample(_ventas(spark, root), fraction, seed)


def table_profile(spark: SparkSession, root: str, table: str = "ventas") -> DataFrame:
    """Row count, and each column's position, SQL type and null count.

    All null counts come from one aggregate; the schema supplies the types.
    """
    df = tables.load(spark, root, table)
    counts = df.agg(F.count(F.lit(1)).alias("__filas"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    rows = [(f.name, i + 1, f.dataType.simpleString().lower(), counts[f.name], counts["__filas"])
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "columna string, posicion int, tipo string, nulos bigint, filas bigint")


# --------------------------------------------------------------------------
# Matching sales to the catalog
# --------------------------------------------------------------------------

def _name_key(col: str):
    return F.lower(F.trim(F.col(col)))


def product_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each product name as typed in the sales, its rows, and the catalog name it
    matches after trimming blanks and ignoring case (null when none).

    ``exacto`` tells whether the typed name already equals that catalog name.
    Names are counted first (an aggregate), so only distinct names meet the
    catalog; the catalog side is reduced to one name per normalised key.
    """
    names = _ventas(spark, root).where(F.col("producto").isNotNull()).groupBy("producto") \
        .agg(F.count(F.lit(1)).alias("filas")).withColumn("_key", _name_key("producto"))
    catalog = tables.load(spark, root, "productos").groupBy(_name_key("nombre").alias("_key")) \
        .agg(F.min("nombre").alias("nombre_catalogo"))
    matched = names.join(catalog, on="_key", how="left")
    return matched.select("producto", "filas", "nombre_catalogo",
                          F.coalesce(F.col("producto") == F.col("nombre_catalogo"), F.lit(False)).alias("exacto"))


PRODUCT_NAME_MATCHES_SQL = """
WITH n AS (SELECT producto, count(*) AS filas, lower(trim(producto)) AS k FROM ventas
           WHERE producto IS NOT NULL GROUP BY producto),
c AS (SELECT lower(trim(nombre)) AS k, min(nombre) AS nombre_catalogo FROM productos GROUP BY 1)
SELECT n.producto, n.filas, c.nombre_catalogo, coalesce(n.producto = c.nombre_catalogo, false) AS exacto
FROM n LEFT JOIN c ON n.k = c.k
"""


def category_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog product sold under its exact name: rows sold, rows whose stated
    category differs from the catalog's, and the catalog category.

    The catalog is a size-checked broadcast; a product holding a large share
    of the sales is then counted map-side like any other key.
    """
    catalog = tables.load(spark, root, "productos").select(
        F.col("nombre").alias("producto"), F.col("categoria").alias("categoria_catalogo"))
    sold = _ventas(spark, root).where(F.col("producto").isNotNull()).select("producto", "categoria")
    joined = sold.join(catalog, on="producto", how="inner")
    differs = F.col("categoria").isNotNull() & (F.col("categoria") != F.col("categoria_catalogo"))
    return joined.groupBy("producto", "categoria_catalogo").agg(
        F.count(F.lit(1)).alias("filas"), F.count_if(differs).alias("discrepantes"))


CATEGORY_MISMATCHES_SQL = """
SELECT v.producto, p.categoria AS categoria_catalogo, count(*) AS filas,
       count(*) FILTER (WHERE v.categoria IS NOT NULL AND v.categoria <> p.categoria) AS discrepantes
FROM ventas v JOIN productos p ON v.producto = p.nombre
GROUP BY v.producto, p.categoria
"""
