"""Sales reports against DuckDB reference SQL, on regular and odd data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import sales
from tests.oracle import assert_matches_sql, assert_same_rows, duckdb_rows

CASES = [
    (sales.product_summary, sales.PRODUCT_SUMMARY_SQL),
    (sales.product_labels, sales.PRODUCT_LABELS_SQL),
    (sales.volume_by_product, sales.VOLUME_BY_PRODUCT_SQL),
    (sales.valid_sales_summary, sales.VALID_SALES_SUMMARY_SQL),
    (sales.revenue_report, sales.REVENUE_REPORT_SQL),
    (sales.export_revenue_report, sales.REVENUE_REPORT_SQL),
    (sales.distinct_products, sales.DISTINCT_PRODUCTS_SQL),
    (sales.price_revenue_trend, sales.PRICE_REVENUE_TREND_SQL),
    (sales.duplicate_sale_ids, sales.DUPLICATE_SALE_IDS_SQL),
    (sales.daily_revenue, sales.DAILY_REVENUE_SQL),
    (sales.sales_filter_bounds, sales.SALES_FILTER_BOUNDS_SQL),
    (sales.revenue_histogram, sales.REVENUE_HISTOGRAM_SQL),
    (sales.sales_describe, sales.SALES_DESCRIBE_SQL),
    (sales.pareto_products, sales.PARETO_PRODUCTS_SQL),
    (sales.filtered_sales_kpis, sales.FILTERED_SALES_KPIS_SQL),
    (sales.filtered_product_summary, sales.FILTERED_PRODUCT_SUMMARY_SQL),
    (sales.filtered_daily_revenue, sales.FILTERED_DAILY_REVENUE_SQL),
    (sales.revenue_by_product, sales.REVENUE_BY_PRODUCT_SQL),
    (sales.product_name_matches, sales.PRODUCT_NAME_MATCHES_SQL),
    (sales.category_mismatches, sales.CATEGORY_MISMATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_product_summary_is_ordered(spark, tables_dir):
    rows = sales.product_summary(spark, tables_dir).collect()
    revenue = [r["ingreso"] for r in rows]
    assert revenue == sorted(revenue, reverse=True)


def test_filtered_summary_adds_up_to_kpis(spark, tables_dir):
    products = sales.filtered_product_summary(spark, tables_dir)
    kpis = sales.filtered_sales_kpis(spark, tables_dir).first()
    totals = products.agg(F.sum("filas"), F.sum("ingreso")).first()
    assert totals[0] == kpis["filas"]
    assert totals[1] == pytest.approx(kpis["ingreso_total"])
    daily = sales.filtered_daily_revenue(spark, tables_dir).agg(F.sum("filas")).first()[0]
    assert daily == kpis["filas"]


def test_table_profile(spark, tables_dir):
    rows = sales.table_profile(spark, tables_dir).collect()
    expected = duckdb_rows(tables_dir, "SELECT count(*), count(*) - count(fecha), "
                                       "count(*) - count(cantidad) FROM ventas")[0]
    by_name = {r["columna"]: r for r in rows}
    assert [r["posicion"] for r in rows] == list(range(1, 10))
    assert by_name["fecha"]["tipo"] == "timestamp_ntz"
    assert by_name["venta_id"]["tipo"] == "bigint"
    assert {r["filas"] for r in rows} == {expected[0]}
    assert by_name["fecha"]["nulos"] == expected[1]
    assert by_name["cantidad"]["nulos"] == expected[2]


def test_sample_is_reproducible_and_sized(spark, tables_dir):
    a = sales.sample_sales(spark, tables_dir)
    b = sales.sample_sales(spark, tables_dir).repartition(3)
    ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert ra == rb
    n = duckdb_rows(tables_dir, "SELECT count(*) FROM ventas")[0][0]
    assert abs(len(ra) - 0.1 * n) <= 4 * (0.09 * n) ** 0.5
    # a sub-bag of the input
    src = {}
    for r in duckdb_rows(tables_dir, "SELECT * FROM ventas"):
        src[r[0]] = src.get(r[0], 0) + 1
    seen = {}
    for r in ra:
        seen[r[0]] = seen.get(r[0], 0) + 1
    assert all(seen[k] <= src[k] for k in seen)


def test_sample_keeps_copies_independently(spark):
    # made-up input: one row repeated 5,000 times and 5,000 distinct rows
    rows = [(1, "x")] * 5000 + [(i, "y") for i in range(2, 5002)]
    df = spark.createDataFrame(rows, "id long, v string")
    from ledgerline.operators.sampling import bernoulli_sample
    kept = bernoulli_sample(df, 0.1, seed=7, chunk=1000)
    copies = kept.where("id = 1").count()
    assert abs(copies - 500) <= 4 * (0.09 * 5000) ** 0.5
    assert abs(kept.where("id > 1").count() - 500) <= 4 * (0.09 * 5000) ** 0.5


def test_sales_describe_quartiles_small(spark):
    from ledgerline.operators.quantiles import exact_quantiles
    df = spark.createDataFrame([(None if x is None else float(x),) for x in [5, 1, 3, 2, 4, None]], "x double")
    q = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    assert (q["n"], q[0.25], q[0.5], q[0.75]) == (5, 2.0, 3.0, 4.0)
    even = spark.createDataFrame([(float(x),) for x in [10, 1, 7, 3]], "x double")
    assert exact_quantiles(even, ["x"], [0.5])["x"][0.5] == 5.0


def test_exact_quantiles_many_values_refine(spark):
    from ledgerline.operators.quantiles import order_statistics
    df = spark.range(0, 200_000).select((F.col("id") * 7 % 200_003).cast("double").alias("x"))
    got = order_statistics(df, [("x", 0), ("x", 99_999), ("x", 199_999)],
                           {"x": tuple(df.agg(F.min("x"), F.max("x")).first())},
                           buckets=16, small=100)
    values = sorted(r[0] for r in df.collect())
    assert got[("x", 0)] == values[0]
    assert got[("x", 99_999)] == values[99_999]
    assert got[("x", 199_999)] == values[199_999]


def test_pareto_running_share_small(spark, tmp_path):
    from ledgerline.operators.windows import ordered_running
    df = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 2.0), ("d", 3.0)], "k string, v double")
    out = ordered_running(df.withColumn("g", F.lit(0)), ["g"], [F.col("v").desc(), F.col("k")],
                          sum_cols=["v"], slices=3).orderBy("posicion").collect()
    assert [r["k"] for r in out] == ["a", "b", "d", "c"]
    assert [r["v_acum"] for r in out] == [5.0, 8.0, 11.0, 13.0]
    assert_same_rows([(r["posicion"],) for r in out], [(0,), (1,), (2,), (3,)])
