"""Cleaning, quality and loading jobs against DuckDB reference SQL and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import etl, quality
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (etl.sales_etl_exact_median, etl.SALES_ETL_EXACT_MEDIAN_SQL),
    (etl.category_sales, etl.CATEGORY_SALES_SQL),
    (etl.top_categories, etl.TOP_CATEGORIES_SQL),
    (etl.product_catalog_etl, etl.PRODUCT_CATALOG_ETL_SQL),
    (etl.inventory_extremes, etl.INVENTORY_EXTREMES_SQL),
    (etl.customer_etl, etl.CUSTOMER_ETL_SQL),
    (etl.comment_lines_export, etl.COMMENT_LINES_EXPORT_SQL),
    (quality.validate_members, quality.VALIDATE_MEMBERS_SQL),
    (quality.customer_email_duplicates, quality.CUSTOMER_EMAIL_DUPLICATES_SQL),
    (quality.table_census, quality.TABLE_CENSUS_SQL),
    (quality.payments_unique_load, quality.PAYMENTS_UNIQUE_LOAD_SQL),
    (quality.double_charges, quality.DOUBLE_CHARGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_approximate_cleaning_differs_only_in_filled_cells(spark, tables_dir):
    approx = etl.sales_etl(spark, tables_dir).alias("a")
    exact = etl.sales_etl_exact_median(spark, tables_dir).alias("e")
    assert approx.count() == exact.count()
    joined = approx.join(exact, on="venta_id")
    for col in ("fecha", "cliente_id", "producto", "categoria", "descuento"):
        assert joined.where(~F.col(f"a.{col}").eqNullSafe(F.col(f"e.{col}"))).count() == 0
    raw = duckdb_rows(tables_dir, "SELECT count(*) FROM (SELECT DISTINCT * FROM ventas) WHERE cantidad IS NULL")
    changed = joined.where(~F.col("a.cantidad").eqNullSafe(F.col("e.cantidad"))).count()
    assert changed in (0, raw[0][0])


def test_sales_report_counts(spark, tables_dir):
    cleaned, report = etl.cleaned_sales(spark, tables_dir, exact=True)
    n, distinct = duckdb_rows(tables_dir, "SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM ventas)) FROM ventas")[0]
    assert report["repetidas_eliminadas"] == n - distinct
    med = duckdb_rows(tables_dir, "SELECT median(cantidad), median(precio_unitario) FROM (SELECT DISTINCT * FROM ventas)")[0]
    assert report["medianas"]["cantidad"] == pytest.approx(med[0])
    assert report["medianas"]["precio_unitario"] == pytest.approx(med[1])


def test_train_test_split_reproducible(spark, tables_dir):
    a = etl.train_test_split(spark, tables_dir)
    rows = {r["venta_id"]: r["conjunto"] for r in a.collect()}
    again = {r["venta_id"]: r["conjunto"] for r in etl.train_test_split(spark, tables_dir).repartition(5).collect()}
    assert rows == again
    n = len(rows)
    share = sum(1 for v in rows.values() if v == "test") / n
    assert abs(share - 0.2) <= 4 * (0.16 / n) ** 0.5


def test_payments_rerun_adds_nothing(spark, tables_dir, tmp_path):
    store = str(tmp_path / "pagos")
    first = quality.payments_unique_load(spark, tables_dir, store=store).count()
    second = quality.payments_unique_load(spark, tables_dir, store=store).count()
    assert first == second


def test_reload_reset_and_append(spark, tables_dir, tmp_path):
    store = str(tmp_path / "gym")
    reset = {r["tabla"]: r["filas"] for r in quality.reload_gym_tables(spark, tables_dir, store=store).collect()}
    for name, n in reset.items():
        assert n == duckdb_rows(tables_dir, f"SELECT count(*) FROM {name}")[0][0]
    catalog_files = sorted(p.name for p in (tmp_path / "gym" / "productos").iterdir())
    again = {r["tabla"]: r["filas"] for r in quality.reload_gym_tables(spark, tables_dir, store=store).collect()}
    assert again == reset
    appended = {r["tabla"]: r["filas"] for r in
                quality.reload_gym_tables(spark, tables_dir, store=store, mode="append").collect()}
    assert appended == {k: 2 * v for k, v in reset.items()}
    assert sorted(p.name for p in (tmp_path / "gym" / "productos").iterdir()) == catalog_files


def test_validate_rules_small(spark):
    from ledgerline.operators.quality import one_of, required, validate
    # made-up member rows with wrong spellings
    df = spark.createDataFrame([(1, None, "m"), (2, 70.0, "M"), (3, 80.0, None)],
                               "id long, peso double, sexo string")
    out = validate(df, "id", [required("peso_requerido", "peso"), one_of("sexo_enum", "sexo", ["M", "F"])])
    assert sorted(map(tuple, out.collect()), key=str) == [
        (1, "peso", "peso_requerido", None), (1, "sexo", "sexo_enum", "m")]


def test_customer_exports_round_trip(spark, tables_dir, tmp_path):
    from ledgerline import tables
    out = str(tmp_path / "clientes")
    stored = etl.customer_etl(spark, tables_dir, out=out)
    schema = stored.schema
    back = spark.read.schema(schema).json(f"{out}/json")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, stored.collect()), key=str)
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "clientes" / "json").glob("part-*")))
    assert text.count("\n") == stored.count()
    assert tables.CLIENTES.fieldNames() == stored.columns


def test_comment_text_round_trip(spark, tables_dir, tmp_path):
    out = str(tmp_path / "comentarios")
    lines = [r["value"] for r in etl.comment_lines_export(spark, tables_dir, out=out).collect()]
    written = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "comentarios").glob("part-*")))
    assert written == "".join(v + "\n" for v in lines)
    ids = [int(v[1:v.index("]")]) for v in lines]
    assert ids == sorted(ids)


def test_approximate_medians_are_observed_and_close(spark, tables_dir):
    _, report = etl.cleaned_sales(spark, tables_dir, exact=False)
    for col in ("cantidad", "precio_unitario"):
        m = report["medianas"][col]
        below, equal, n = duckdb_rows(
            tables_dir, f"SELECT count(*) FILTER (WHERE {col} < {m}), count(*) FILTER (WHERE {col} = {m}), "
                        f"count({col}) FROM (SELECT DISTINCT * FROM ventas)")[0]
        assert equal >= 1
        middle = (n - 1) / 2
        assert below - 0.01 * n <= middle <= below + equal - 1 + 0.01 * n
