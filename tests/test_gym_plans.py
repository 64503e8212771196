"""Training routines and meal plans against the stored catalogs, and streams over table folders."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.plans import gym, streams
from tests.oracle import assert_matches_sql


def test_routines_follow_the_diet(spark, tables_dir):
    assert_matches_sql(gym.routine_assignment(spark, tables_dir), tables_dir, gym.ROUTINE_ASSIGNMENT_SQL)


def test_meals_match_diet_and_slot(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = gym.weekly_meal_plan(spark, root).cache()
    recipes = tables.load(spark, root, "recetas").select("receta_id", F.col("dieta").alias("d"), F.col("tipo_comida").alias("t"))
    chosen = plan.join(recipes, "receta_id")
    assert chosen.count() == plan.count() > 0
    assert chosen.where("not startswith(d, dieta) or lower(t) != lower(tipo_comida)").count() == 0
    assert plan.groupBy("id_miembro", "dia_semana", "orden").count().where("count > 1").count() == 0


@pytest.mark.parametrize("job", [streams.sensor_stream_history, streams.stream_latest, streams.stream_forecast])
def test_streams_read_a_table_of_part_files(spark, data_dir, tmp_path, job):
    readings = tables.load(spark, os.path.join(data_dir, "sf0.001"), "lecturas")
    readings.repartition(3).write.parquet(str(tmp_path / "folder" / "lecturas.parquet"))
    assert job(spark, str(tmp_path / "folder")).count() == job(spark, os.path.join(data_dir, "sf0.001")).count() > 0
