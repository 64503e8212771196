"""Reports beside stored outputs, damaged tables, and models that ignore the files' layout."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.models.features import for_iteration
from ledgerline.plans import etl, ml_sales
from ledgerline.sources.loading import read_stored, read_unique, unique_append


def _report(spark, path):
    return {r.medida: r.valor for r in spark.read.json(f"{path}_informe").collect()}


def test_catalog_report_lists_fills_and_medians(spark, data_dir, tmp_path):
    path = str(tmp_path / "productos")
    root = os.path.join(data_dir, "odd")
    etl.product_catalog_etl(spark, root, out=path)
    assert set(_report(spark, path)) == {"rellenados", "medianas"}


def test_tree_report_holds_its_test_accuracy(spark, data_dir, tmp_path):
    path = str(tmp_path / "arbol")
    scored = ml_sales.high_revenue_tree(spark, os.path.join(data_dir, "sf0.001"), store=path)
    right = scored.agg(F.avg((F.col("etiqueta") == F.col("prediccion")).cast("double"))).first()[0]
    assert float(_report(spark, path)["exactitud"]) == pytest.approx(right)


def test_nothing_stored_differs_from_a_damaged_table(spark, tmp_path):
    assert read_stored(spark, str(tmp_path / "none")) is None
    (tmp_path / "empty").mkdir()
    assert read_stored(spark, str(tmp_path / "empty")) is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_bytes(b"cut off, made up for this test")
    with pytest.raises(Exception):
        read_stored(spark, str(tmp_path / "damaged")).count()


def test_model_input_is_dealt_alike_from_any_layout(spark):
    rows = spark.range(1000).withColumn("v", F.rand(1))
    stored = [tuple(r) for r in rows.collect()]

    def dealt(df):
        return [tuple(r) for r in for_iteration(df).withColumn("part", F.spark_partition_id()).collect()]

    one = spark.createDataFrame(stored, rows.schema).coalesce(1)
    many = spark.createDataFrame(stored[::-1], rows.schema).repartition(7)
    assert dealt(one) == dealt(many)


def test_a_larger_model_input_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.models.features.ROWS_EACH", 50)
    dealt = for_iteration(spark.range(1000))
    assert dealt.rdd.getNumPartitions() == 20 and dealt.count() == 1000


def test_unique_load_reads_only_the_buckets_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "claves")
    rows = spark.range(200).select(F.when(F.col("id") > 0, F.col("id")).alias("clave"), F.lit("a").alias("v"))
    assert unique_append(spark, rows.unionAll(rows), path, ["clave"], [F.col("v")], buckets=8) == (200, 200)
    folders = sorted((tmp_path / "claves").glob("cubeta_de_8=*"))
    assert len(folders) == 8
    first, last = [spark.read.parquet(str(f)).where("clave is not null").first().clave for f in (folders[0], folders[-1])]
    for file in folders[-1].glob("*.parquet"):
        file.write_bytes(b"cut off, made up for this test")
    # Keys of another number type and another bucket count still find their bucket.
    again = spark.createDataFrame([(first, "b")], "clave int, v string")
    assert unique_append(spark, again, path, ["clave"], [F.col("v")], buckets=3) == (0, 1)
    with pytest.raises(Exception):
        unique_append(spark, spark.createDataFrame([(last, "b")], "clave long, v string"), path, ["clave"], [F.col("v")])


def test_unique_load_of_nothing_and_into_a_plain_table(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "clave long, v string")
    none = str(tmp_path / "none")
    assert unique_append(spark, rows.limit(0), none, ["clave"], [F.col("v")]) == (0, 0)
    assert read_unique(spark, none, rows).collect() == []
    assert unique_append(spark, rows, none, ["clave"], [F.col("v")]) == (1, 0)
    assert read_unique(spark, none, rows).collect() == rows.collect()
    rows.write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="not stored in buckets"):
        unique_append(spark, rows, str(tmp_path / "plain"), ["clave"], [F.col("v")])
