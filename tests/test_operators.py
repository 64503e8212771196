"""Small goldens for the generic operators and column helpers (made-up rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline import functions as fn
from ledgerline.operators import filters
from ledgerline.operators.cleaning import most_frequent, prepare_sales, replace_sentinel
from ledgerline.operators.joins import append_unique, lookup
from ledgerline.operators.sampling import hash_split


def _sales(spark):
    rows = [("a", 2.0, 10.0, "2025-03-01 10:00:00"), ("b", None, 5.0, "2025-03-02 00:00:00"),
            (None, 1.0, 7.0, "2025-03-31 23:59:59"), ("a", 3.0, None, None), ("c", 4.0, 100.0, "2025-04-01 00:00:00")]
    return spark.createDataFrame(rows, "producto string, cantidad double, precio_unitario double, fecha string") \
        .withColumn("fecha", F.col("fecha").cast("timestamp_ntz"))


def test_filter_in_and_equals(spark):
    df = _sales(spark)
    assert filters.filter_in(df, "producto", []).count() == 0
    assert filters.filter_in(df, "producto", ["a"]).count() == 2
    assert filters.filter_in(df, "producto", ["a", None]).count() == 3
    assert filters.filter_equals(df, "producto", None).count() == 5
    assert filters.filter_equals(df, "producto", "c").count() == 1


def test_filter_sales_inclusive_bounds(spark):
    out = filters.filter_sales(_sales(spark), None, (5.0, 10.0), (7.0, 20.0), ("2025-03-01", "2025-03-31"))
    assert sorted(r["producto"] or "" for r in out.collect()) == ["", "a"]


def test_thresholds_are_strict(spark):
    df = spark.createDataFrame([(39,), (40,), (41,), (None,)], "temperatura long")
    assert [r[0] for r in filters.threshold_alerts(df).collect()] == [41]
    logins = spark.createDataFrame([("FAIL", 5), ("fail ", 6), ("OK", 9), (None, 7)], "estatus string, intentos long")
    assert filters.suspicious_logins(logins).count() == 1


def test_cast_project_preview_union(spark):
    df = spark.createDataFrame([("1.9", True), ("x", False)], "q string, b boolean")
    out = filters.cast_columns(df, {"q": "double", "b": "int"}).collect()
    assert out[0]["q"] == 1.9 and out[1]["q"] is None and out[0]["b"] == 1
    assert filters.cast_columns(spark.createDataFrame([(2.7,), (-2.7,)], "q double"), {"q": "int"}) \
        .collect() == [(2,), (-2,)]
    p = filters.project(_sales(spark), ["producto", "cantidad"], rename={"cantidad": "q"})
    assert p.columns == ["producto", "q"]
    top = filters.preview(_sales(spark), 2, [F.col("precio_unitario").desc_nulls_last()]).collect()
    assert [r["producto"] for r in top] == ["c", "a"]
    assert filters.append_rows(_sales(spark), _sales(spark)).count() == 10


def test_prepare_sales_policies(spark):
    df = _sales(spark)
    assert prepare_sales(df, "drop").count() == 3
    keep = prepare_sales(df, "keep")
    assert keep.count() == 5 and keep.where(F.col("ingreso").isNull()).count() == 2


def test_mode_and_sentinel(spark):
    df = spark.createDataFrame([("F",), ("M",), ("M",), ("F",), (None,), (None,), (None,)], "g string")
    assert most_frequent(df, "g") == "F"
    e = spark.createDataFrame([("sin_email",), (None,), ("x@y.z",), ("SIN_EMAIL",)], "email string")
    assert [r[0] for r in e.select(replace_sentinel("email", "sin_email", "none")).collect()] == \
        ["none", "none", "x@y.z", "SIN_EMAIL"]


def test_lookup_and_unique_append(spark):
    facts = spark.createDataFrame([(1, 2), (2, 9)], "id long, producto_id long")
    dim = spark.createDataFrame([(2, 5.0)], "producto_id long, precio double")
    got = {r["id"]: r["precio"] for r in lookup(facts, dim, "producto_id").collect()}
    assert got == {1: 5.0, 2: None}
    incoming = spark.createDataFrame([(1, None, "m1", 3), (2, None, "m1", 1), (3, 7, "m1", 2), (4, 7, "m2", 2)],
                                     "pago_id long, id_miembro long, concepto string, dia int")
    admitted = append_unique(incoming, None, ["id_miembro", "concepto"], [F.col("dia"), F.col("pago_id")])
    assert sorted(r["pago_id"] for r in admitted.collect()) == [2, 3, 4]
    again = append_unique(incoming, admitted, ["id_miembro", "concepto"], [F.col("dia"), F.col("pago_id")])
    assert again.count() == 0


def test_hash_split_ignores_layout(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = {r["k"]: r["conjunto"] for r in hash_split(df, "k").collect()}
    b = {r["k"]: r["conjunto"] for r in hash_split(df.repartition(7), "k").collect()}
    assert a == b


def test_date_text_and_body_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30), 90, "Ana María", 70.0, 1.75, 20.0, 35.0, 80.0, 50.0)],
                               "t timestamp_ntz, m int, n string, peso double, altura double, "
                               "grasa_corporal double, masa_muscular double, cintura double, muslo double")
    times = fn.visit_times("t", "m")
    r = df.select(times["hora_entrada"], times["hora_salida"], fn.first_word("n"),
                  fn.padded_code("M", F.lit(7), 4), fn.shift_days(F.to_date("t"), -3),
                  *[e.alias(k) for k, e in fn.body_metrics().items()]).first()
    assert tuple(r[:5]) == ("23:30:00", "01:00:00", "Ana", "M0007", dt.date(2024, 12, 29))
    assert (r["bmi"], r["agua"], r["cadera"], r["pantorrilla"]) == (22.86, 45.0, 96.0, 32.5)


def test_histogram_by_group_and_constant(spark):
    from ledgerline.operators.aggregates import equal_width_histogram
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 5.0), ("b", None)], "g string, x double")
    got = sorted(map(tuple, equal_width_histogram(df, "x", 2, by="g").collect()))
    assert got == [("a", 0, 0.0, 5.0, 1), ("a", 1, 5.0, 10.0, 1), ("b", 1, 5.0, 10.0, 1)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [tuple(r) for r in equal_width_histogram(const, "x", 4).collect()] == [(0, 3.0, 3.0, 2)]


def test_centroids_table(spark):
    from pyspark.ml.clustering import KMeans

    from ledgerline.models.clustering import centroids
    from ledgerline.models.features import assemble
    df = assemble(spark.createDataFrame([(0.0, 0.0), (0.1, 0.0), (10.0, 10.0), (10.1, 10.0)], "a double, b double"),
                  ["a", "b"])
    model = KMeans(k=2, seed=1).fit(df)
    rows = sorted(tuple(r)[1:] for r in centroids(spark, model, ["a", "b"]).collect())
    assert rows == [(0.05, 0.0), (10.05, 10.0)]


def test_lookup_default_and_weighted_split(spark):
    from ledgerline.operators.sampling import weighted_split
    facts = spark.createDataFrame([(1, "a"), (2, "zz")], "id long, nombre string")
    dim = spark.createDataFrame([("a", 7)], "nombre string, producto_id long")
    got = {r["id"]: r["producto_id"] for r in lookup(facts, dim, "nombre", defaults={"producto_id": -1}).collect()}
    assert got == {1: 7, 2: -1}
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    parts = {r["conjunto"]: r["count"] for r in
             weighted_split(df, "k", [0.7, 0.2, 0.1], ["train", "valid", "test"]).groupBy("conjunto").count().collect()}
    assert set(parts) == {"train", "valid", "test"}
    for name, share in (("train", 0.7), ("valid", 0.2), ("test", 0.1)):
        assert abs(parts[name] / 20000 - share) < 0.02
