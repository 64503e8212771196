"""Joined reports against DuckDB reference SQL, and laws where SQL cannot state them."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import facts, gym, gym_reports, ml_members, ml_sales, quality, sales, telemetry
from ledgerline.sources.versions import read_table
from tests.oracle import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("job,sql", [
    (facts.sales_fact_table, facts.SALES_FACT_TABLE_SQL),
    (facts.classified_product_summary, facts.CLASSIFIED_PRODUCT_SUMMARY_SQL),
    (facts.customer_purchase_profile, facts.CUSTOMER_PURCHASE_PROFILE_SQL),
    (gym.gym_member_overview, gym.GYM_MEMBER_OVERVIEW_SQL),
    (gym.shop_product_pairs, gym.SHOP_PRODUCT_PAIRS_SQL),
    (quality.schema_violations, quality.SCHEMA_VIOLATIONS_SQL),
    (telemetry.success_after_failures, telemetry.SUCCESS_AFTER_FAILURES_SQL),
    (telemetry.sensor_silences, telemetry.SENSOR_SILENCES_SQL),
    (gym_reports.gym_monthly_report, gym_reports.GYM_MONTHLY_REPORT_SQL),
    (gym_reports.trainer_timetable, gym_reports.TRAINER_TIMETABLE_SQL),
    (facts.customer_cohorts, facts.CUSTOMER_COHORTS_SQL),
    (facts.restock_plan, facts.RESTOCK_PLAN_SQL),
    (ml_members.stock_value_features, ml_members.STOCK_VALUE_FEATURES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_facts_and_rows_set_aside_are_all_sales(spark, tables_dir, tmp_path):
    stored = facts.sales_fact_table(spark, tables_dir, str(tmp_path)).count()
    aside = spark.read.parquet(str(tmp_path / "apartadas"))
    assert len(aside.columns) == 9
    assert stored + aside.count() == duckdb_rows(tables_dir, "SELECT count(*) FROM (SELECT DISTINCT * FROM ventas)")[0][0]


def test_product_histogram_adds_up(spark, tables_dir):
    by_product = sales.product_revenue_histogram(spark, tables_dir).groupBy("bin").agg(F.sum("filas")).collect()
    assert dict(map(tuple, by_product)) == {r["bin"]: r["filas"] for r in
                                            sales.revenue_histogram(spark, tables_dir).collect()}


def test_cluster_centres_are_settled(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = ml_sales.sales_cluster_centres(spark, folder).orderBy("cluster").collect()
    points = np.array(duckdb_rows(folder, "SELECT cantidad, precio_unitario, cantidad * precio_unitario FROM ventas "
                                          "WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL"))
    centres = np.array([r[1:4] for r in rows])
    distances = ((points[:, None] - centres[None]) ** 2).sum(2)
    nearest = distances.argmin(1)
    assert [r["filas"] for r in rows] == np.bincount(nearest).tolist()
    assert sum(r["costo"] for r in rows) == pytest.approx(distances.min(1).sum())
    settled = sum(((points[nearest == i] - points[nearest == i].mean(0)) ** 2).sum() for i in range(3))
    assert settled >= 0.99 * distances.min(1).sum()


def test_every_sale_gets_its_persona(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = ml_sales.persona_recommendations(spark, folder)
    found = sorted((r[0], r[1] or -1) for r in rows.select("venta_id", "cliente_id").collect())
    assert found == sorted((a, b or -1) for a, b in duckdb_rows(folder, "SELECT venta_id, cliente_id FROM ventas"))
    for persona, actions in {tuple(r) for r in rows.select("persona", "recomendaciones").distinct().collect()}:
        assert ml_sales.RECOMMENDATIONS[persona] == actions


def test_members_get_the_actions_of_their_profile(spark, tables_dir):
    rows = ml_members.member_recommendations(spark, tables_dir).toPandas()
    members = spark.read.parquet(os.path.join(tables_dir, "miembros.parquet")).toPandas()
    assert sorted(rows.id_miembro) == sorted(members.id_miembro)
    both = rows.merge(members.fillna({"precio_mensual": 0.0}), on="id_miembro")
    means = both.groupby("cluster")[["precio_mensual", "meses_inscrito"]].mean()
    above, below = (means > means.mean()).all(axis=1), (means < means.mean()).all(axis=1)
    for cluster, row in rows.groupby("cluster").first().iterrows():
        want = "Cliente Premium" if above[cluster] else "Cliente Nuevo" if below[cluster] else "Cliente Estándar"
        assert row.perfil == want and row.recomendaciones == ml_members.MEMBER_ACTIONS[want]


def test_code_book_and_daily_revenue_are_stored(spark, tables_dir, tmp_path):
    features = ml_members.stock_value_features(spark, tables_dir, str(tmp_path / "codes"))
    book = {r.categoria: r.codigo for r in read_table(spark, str(tmp_path / "codes")).collect()}
    assert sorted(book, key=book.get) == sorted(book) and {r.categoria_codigo for r in features.collect()} == set(book.values())
    table = sales.filtered_product_summary(spark, tables_dir, store=str(tmp_path / "daily"))
    daily = spark.read.parquet(str(tmp_path / "daily"))
    assert daily.agg(F.sum("ingreso")).first()[0] == pytest.approx(table.agg(F.sum("ingreso")).first()[0])


def test_shapley_report_holds_the_mean_of_each_feature(spark, data_dir, tmp_path):
    path = str(tmp_path / "shapley")
    rows = ml_sales.shapley_explanations(spark, os.path.join(data_dir, "sf0.001"), store=path)
    want = {r.caracteristica: r.media_abs for r in ml_sales.shapley_summary(rows).collect()}
    told = {r.medida: float(r.valor) for r in spark.read.json(f"{path}_informe").collect()}
    assert told == pytest.approx(want)


def test_body_progress_matches_reference_sql(spark, tables_dir):
    assert_matches_sql(gym_reports.body_progress_history(spark, tables_dir), tables_dir,
                       gym_reports.BODY_PROGRESS_HISTORY_SQL, abs_=0.0101)
