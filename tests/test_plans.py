"""Physical plans: predicates reach the scan, scans read only what they need,
and relational jobs evaluate no Python code."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from ledgerline.plans import etl, gym, quality, sales, telemetry


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


RELATIONAL = [sales.product_summary, sales.filtered_sales_kpis, sales.pareto_products, sales.daily_revenue,
              sales.price_revenue_trend, gym.ticket_totals, gym.billing_schedule, gym.visit_durations,
              gym.payment_gaps, telemetry.sensor_statistics, telemetry.user_risk_levels,
              telemetry.late_readings, quality.validate_members, quality.double_charges,
              etl.comment_lines]


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_evaluation(spark, root, job):
    plan = _plan(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_filters_reach_the_scan(spark, root):
    plan = _plan(telemetry.temperature_alerts(spark, root))
    assert "PushedFilters: [IsNotNull(temperatura), GreaterThan(temperatura,40)]" in plan
    plan = _plan(sales.filtered_sales_kpis(spark, root))
    assert "GreaterThanOrEqual(precio_unitario,100.0)" in plan
    assert "GreaterThanOrEqual(fecha,2025-03-01T00:00)" in plan
    assert "EqualTo(categoria,Electrónica)" in plan


def test_scans_are_pruned(spark, root):
    plan = _plan(sales.product_summary(spark, root))
    assert "ReadSchema: struct<producto:string,cantidad:double,precio_unitario:double>" in plan
    plan = _plan(gym.member_ticket_summary(spark, root))
    assert "ReadSchema: struct<ticket_id:bigint,id_miembro:bigint>" in plan


def test_grouped_reports_aggregate_map_side(spark, root):
    plan = _plan(sales.product_summary(spark, root))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan
