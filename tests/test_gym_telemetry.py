"""Gym, sensor and login jobs against DuckDB reference SQL and small goldens."""

from __future__ import annotations

import pytest

from ledgerline.plans import gym, telemetry
from tests.oracle import assert_matches_sql

CASES = [
    (gym.ticket_totals, gym.TICKET_TOTALS_SQL),
    (gym.member_ticket_summary, gym.MEMBER_TICKET_SUMMARY_SQL),
    (gym.billing_schedule, gym.BILLING_SCHEDULE_SQL),
    (gym.member_bmi, gym.MEMBER_BMI_SQL),
    (gym.nutrition_targets, gym.NUTRITION_TARGETS_SQL),
    (gym.plan_offer_recommendation, gym.PLAN_OFFER_RECOMMENDATION_SQL),
    (gym.visit_durations, gym.VISIT_DURATIONS_SQL),
    (gym.busiest_gym_days, gym.BUSIEST_GYM_DAYS_SQL),
    (gym.payment_gaps, gym.PAYMENT_GAPS_SQL),
    (telemetry.sensor_statistics, telemetry.SENSOR_STATISTICS_SQL),
    (telemetry.temperature_alerts, telemetry.TEMPERATURE_ALERTS_SQL),
    (telemetry.sensor_consumption, telemetry.SENSOR_CONSUMPTION_SQL),
    (telemetry.suspicious_logins, telemetry.SUSPICIOUS_LOGINS_SQL),
    (telemetry.failure_counts, telemetry.FAILURE_COUNTS_SQL),
    (telemetry.brute_force_ips, telemetry.BRUTE_FORCE_IPS_SQL),
    (telemetry.user_risk_levels, telemetry.USER_RISK_LEVELS_SQL),
    (telemetry.late_readings, telemetry.LATE_READINGS_SQL),
    (telemetry.sensor_daily_summary, telemetry.SENSOR_DAILY_SUMMARY_SQL),
    (telemetry.sensor_anomalies, telemetry.SENSOR_ANOMALIES_SQL),
    (telemetry.login_failure_hours, telemetry.LOGIN_FAILURE_HOURS_SQL),
    (gym.member_visit_summary, gym.MEMBER_VISIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_sensor_stats_golden(spark):
    df = spark.createDataFrame([("s1", 28), ("s1", 30), ("s1", 27), ("s2", 22), ("s2", 35), ("s2", 45),
                                ("s3", 40), ("s3", 42), ("s3", 39), ("s4", None)],
                               "sensor string, temperatura long")
    out = {r["sensor"]: r for r in telemetry.sensor_stats(df).collect()}
    assert out["s1"]["media"] == pytest.approx(28.3333, abs=1e-4)
    assert out["s2"]["desviacion"] == pytest.approx(11.5326, abs=1e-4)
    assert out["s4"]["n"] == 0 and out["s4"]["media"] is None


def test_visit_minutes_wrap_and_invalid(spark):
    from ledgerline.functions import visit_minutes
    df = spark.createDataFrame([("23:30:00", "00:45:00"), ("10:00:15", "11:30:15"), ("10:00:00", "n/d"),
                                ("10:00:00", None), ("10:00:00", "25:00:00")], "hora_entrada string, hora_salida string")
    assert [r[0] for r in df.select(visit_minutes()).collect()] == [75, 90, None, None, None]


def test_offer_rule_accents(spark):
    from ledgerline.functions import offer_for_plan
    df = spark.createDataFrame([("VIP ",), ("premium",), ("Basica",), ("Básica",), ("Eco",), (None,)], "t string")
    assert [r[0] for r in df.select(offer_for_plan("t")).collect()] == [
        "upsell", "upsell", "promociones", "ofertas mixtas", "promociones", "ofertas mixtas"]


def test_login_thresholds_golden(spark, tmp_path):
    from ledgerline.functions import is_failure
    df = spark.createDataFrame([("FAIL",), ("fail",), ("Fail ",), ("OK",), (None,)], "estatus string")
    assert [r[0] for r in df.select(is_failure()).collect()] == [True, True, True, False, None]
