"""Fits from moments, stored models, versioned tables and self-compacting stream logs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import functions as F

from ledgerline.models import moments, store
from ledgerline.models.features import assemble
from ledgerline.sources.loading import load_tables
from ledgerline.sources.versions import newest_version, read_table, replace_table
from ledgerline.streaming import sensors


@pytest.fixture(scope="module")
def points(spark):
    rnd = random.Random(1)
    rows = [(i % 3, x := rnd.gauss(50, 9), y := rnd.gauss(2, 0.4), 3 * x - 40 * y + rnd.gauss(0, 6), 7.0) for i in range(600)]
    return spark.createDataFrame(rows, "fold int, x double, y double, label double, constant double").persist()


@pytest.mark.parametrize("penalty,share", [(0.0, 0.0), (0.5, 0.0), (2.0, 0.5), (4.0, 1.0)])
def test_fits_equal_those_on_the_rows(points, penalty, share):
    columns = ["x", "y", "constant", "label"]
    parts = moments.moments_by(points, columns, ["fold"])
    train = moments.Moments.merged(parts[k,] for k in (0, 1))
    line = moments.elastic_net(train, penalty, share)
    data = assemble(points, columns[:-1])
    model = LinearRegression(regParam=penalty, elasticNetParam=share, maxIter=500, tol=1e-12).fit(data.where("fold < 2"))
    assert line.coefficients == pytest.approx(model.coefficients.toArray(), abs=1e-5)
    want = RegressionEvaluator(metricName="r2").evaluate(model.transform(data.where("fold = 2")))
    assert line.r2(parts[2,]) == pytest.approx(want, abs=1e-6)


def test_tuning_without_a_varying_label():
    flat = moments.Moments(5, np.array([1.0, 2.0]), np.array([[1.0, 0.0], [0.0, 0.0]]))
    assert {p[2] for p in moments.tune_elastic_net([flat, flat])} == {None}


def test_one_fit_serves_all_jobs_until_the_input_changes(spark, points, tmp_path):
    fits = []

    def fit(rows):
        fits.append(rows)
        return LinearRegression(regParam=0.1).fit(assemble(rows, ["x", "y"])), {"rows": rows.count()}

    rows = points.select("x", "y", "label")
    first, figures = store.fitted(rows, "line", LinearRegressionModel, fit, folder=str(tmp_path), penalty=0.1)
    again, same = store.fitted(rows.repartition(7), "line", LinearRegressionModel, fit, folder=str(tmp_path), penalty=0.1)
    assert len(fits) == 1 and figures == same == {"rows": 600} and again.coefficients == first.coefficients
    store.fitted(rows, "line", LinearRegressionModel, fit, folder=str(tmp_path), penalty=0.2)
    store.fitted(rows.unionAll(rows.limit(1)), "line", LinearRegressionModel, fit, folder=str(tmp_path), penalty=0.1)
    store.fitted(rows.unionAll(rows), "line", LinearRegressionModel, fit, folder=str(tmp_path), penalty=0.1)
    assert len(fits) == 4


def test_a_failed_load_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "members")
    load_tables(spark, {"members": spark.range(5)}, str(tmp_path))
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        load_tables(spark, {"members": broken}, str(tmp_path))
    assert read_table(spark, path).count() == 5
    assert replace_table(read_table(spark, path).where("id > 0"), path).count() == 4
    counts = load_tables(spark, {"members": spark.range(3)}, str(tmp_path), mode="append").collect()
    assert [tuple(r) for r in counts] == [("members", 7)]


def test_a_long_stream_log_is_read_from_few_folders(spark, tmp_path):
    path, write = str(tmp_path), sensors.epoch_log_writer(str(tmp_path), ["sensor"], compact_every=4)
    held = {}

    def run(epoch):
        changed = {f"s{epoch % 5}": epoch, "all": epoch}
        write(spark.createDataFrame(list(changed.items()), "sensor string, value long").coalesce(1), epoch)
        return changed

    def read():
        rows = sensors.read_latest(spark, path, ["sensor"])
        folders = {os.path.dirname(file) for file in rows.inputFiles()}
        assert len(folders) <= 5
        return {r.sensor: r.value for r in rows.collect()}

    for epoch in range(23):
        held |= run(epoch)
    assert read() == held and newest_version(spark, path, "since=", "epoch={}/_SUCCESS") == 19

    # A stop while a compaction is written: its mark is missing, and the batch is run again.
    held |= run(23)
    os.remove(tmp_path / "since=23" / "epoch=23" / "_SUCCESS")
    assert read() == held
    run(23)
    assert read() == held and newest_version(spark, path, "since=", "epoch={}/_SUCCESS") == 23
    # A stop after it: running the batch again must not replace what was compacted.
    run(23)
    assert read() == held
