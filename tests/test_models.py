"""Model jobs: exact answers where they exist (SQL, closed forms), laws elsewhere."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from ledgerline.models import features
from ledgerline.models.explain import shapley_values, tree_shapley_values
from ledgerline.plans import ml_members, ml_sales
from tests.oracle import assert_matches_sql, duckdb_rows

SQL_CASES = [
    (features.category_frequency_index, features.CATEGORY_FREQUENCY_INDEX_SQL),
    (features.standardized_sales_features, features.STANDARDIZED_SALES_FEATURES_SQL),
    (features.polynomial_sales_features, features.POLYNOMIAL_SALES_FEATURES_SQL),
    (ml_sales.revenue_simple_fit, ml_sales.REVENUE_SIMPLE_FIT_SQL),
    (ml_sales.category_silhouette, ml_sales.CATEGORY_SILHOUETTE_SQL),
    (ml_members.fee_kfold_scores, ml_members.FEE_KFOLD_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, rel=1e-6, abs_=1e-6)


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def xy(sf):
    rows = duckdb_rows(sf, "SELECT cantidad, precio_unitario FROM ventas "
                           "WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL")
    x = np.array(rows, dtype=float)
    return x, x[:, 0] * x[:, 1]


def _coef(df):
    return {r["termino"]: r["coeficiente"] for r in df.collect()}


def test_multiple_fit_is_least_squares(spark, sf, xy):
    x, y = xy
    a = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(a, y, rcond=None)[0]
    got = _coef(ml_sales.revenue_multiple_fit(spark, sf))
    assert np.allclose([got["intercepto"], got["cantidad"], got["precio_unitario"]], beta, rtol=1e-6)


def test_ridge_matches_closed_form(spark, sf, xy):
    x, y = xy
    n = len(y)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc / n + 0.5 * np.eye(2), xc.T @ yc / n)
    b = y.mean() - x.mean(0) @ w
    got = _coef(ml_sales.revenue_ridge_fit(spark, sf))
    assert np.allclose([got["cantidad"], got["precio_unitario"]], w, rtol=1e-4)
    assert got["intercepto"] == pytest.approx(b, rel=1e-4)


def test_lasso_satisfies_optimality(spark, sf, xy):
    x, y = xy
    n = len(y)
    got = _coef(ml_sales.revenue_lasso_fit(spark, sf))
    w = np.array([got["cantidad"], got["precio_unitario"]])
    resid = y - got["intercepto"] - x @ w
    grad = -(x.T @ resid) / n
    scale = np.abs(x.T @ (y - y.mean())).max() / n
    for j in range(2):
        if w[j] != 0:
            assert abs(grad[j] + 0.5 * np.sign(w[j])) <= 1e-3 * scale
        else:
            assert abs(grad[j]) <= 0.5 + 1e-3 * scale
    assert abs(resid.mean()) <= 1e-6 * np.abs(y).mean()


def test_polynomial_fit_recovers_product(spark, sf):
    got = {r["termino"]: r for r in ml_sales.revenue_polynomial_fit(spark, sf).collect()}
    assert got["xy"]["coeficiente"] == pytest.approx(1.0, abs=1e-6)
    for t in ("x", "x2", "y", "y2"):
        assert abs(got[t]["coeficiente"]) < 1e-6
    assert got["xy"]["r2"] == pytest.approx(1.0, abs=1e-9)


def test_tuning_and_comparison_laws(spark, sf):
    grid = ml_sales.elastic_net_tuning(spark, sf).collect()
    assert len(grid) == 9 and sum(r["mejor"] for r in grid) == 1
    best = [r for r in grid if r["mejor"]][0]
    assert best["r2_medio"] == max(r["r2_medio"] for r in grid) and best["r2_medio"] <= 1
    comp = {r["modelo"]: r for r in ml_sales.regressor_comparison(spark, sf).collect()}
    assert list(comp) == ["lineal_simple", "lineal_multiple", "ridge", "lasso", "polinomial", "validacion_cruzada"]
    assert comp["polinomial"]["r2"] >= 0.999999
    assert [m for m, r in comp.items() if r["mejor"]] == ["polinomial"]


def test_tree_laws(spark, sf):
    rows = ml_sales.high_revenue_tree(spark, sf).collect()
    n = duckdb_rows(sf, "SELECT count(*) FROM ventas")[0][0]
    assert abs(len(rows) / n - 0.2) <= 0.01
    acc = sum(r["etiqueta"] == r["prediccion"] for r in rows) / len(rows)
    ones = sum(r["etiqueta"] for r in rows) / len(rows)
    assert acc >= max(ones, 1 - ones)


def test_forest_laws(spark, sf):
    forest, scored = ml_sales.fit_high_revenue_forest(spark, sf)
    rows = scored.collect()
    assert all(0 <= r["probabilidad"] <= 1 for r in rows)
    assert all(r["prediccion"] == int(r["probabilidad"] > 0.5) for r in rows)
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    auc = BinaryClassificationEvaluator(labelCol="etiqueta", rawPredictionCol="probabilidad").evaluate(scored)
    assert auc >= 0.9
    imp = forest.featureImportances.toArray()
    assert imp.sum() == pytest.approx(1.0, abs=1e-9) and all(0 <= v <= 1 for v in imp)
    cm = ml_sales.classifier_confusion_matrix(spark, sf).collect()
    assert sum(r["filas"] for r in cm) == len(rows)


def test_shapley_values_add_up(spark, sf):
    expl = ml_sales.shapley_explanations(spark, sf)
    scored = ml_sales.high_revenue_boosted(spark, sf).groupBy("venta_id").agg(F.first("puntuacion").alias("f"))
    sums = expl.groupBy("venta_id", "base").agg(F.sum("valor").alias("s"), F.count(F.lit(1)).alias("k"))
    joined = sums.join(scored, "venta_id").collect()
    assert joined and all(abs(r["base"] + r["s"] / (r["k"] // 2) - r["f"]) <= 1e-6 for r in joined)


def test_shapley_exact_on_additive_model(spark):
    from ledgerline.models.explain import shapley_values
    rows = spark.createDataFrame([(1, 1.0, 2.0), (2, 3.0, -1.0)], "id long, a double, b double")
    bg = [(0.0, 0.0), (2.0, 2.0)]
    out = shapley_values(rows, "id", ["a", "b"], bg,
                         lambda df: df.withColumn("_f", 2 * F.col("a") + F.col("a") * F.col("b")))
    got = {(r["id"], r["caracteristica"]): r["valor"] for r in out.collect()}
    # brute force over both orderings and the background
    def f(a, b):
        return 2 * a + a * b
    for rid, a, b in [(1, 1.0, 2.0), (2, 3.0, -1.0)]:
        va = np.mean([0.5 * ((f(a, bb) - f(ba, bb)) + (f(a, b) - f(ba, b))) for ba, bb in bg])
        assert got[(rid, "a")] == pytest.approx(va)
        assert got[(rid, "a")] + got[(rid, "b")] == pytest.approx(f(a, b) - np.mean([f(*x) for x in bg]))


def test_kmeans_laws(spark, sf):
    seg = ml_sales.sales_kmeans_segments(spark, sf).collect()
    n = duckdb_rows(sf, "SELECT count(*) FROM ventas WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL")[0][0]
    assert sum(r["filas"] for r in seg) == n
    assert [r["cluster"] for r in seg] == [0, 1, 2] and seg[2]["etiqueta"] == "Estratégico"
    elbow = ml_sales.kmeans_elbow(spark, sf).collect()
    total_ss = duckdb_rows(sf, "SELECT (var_pop(cantidad) + var_pop(precio_unitario) + "
                               "var_pop(cantidad * precio_unitario)) * count(*) FROM ventas "
                               "WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL")[0][0]
    assert [r["k"] for r in elbow] == list(range(2, 9))
    assert all(0 <= r["costo"] <= total_ss * (1 + 1e-9) for r in elbow)


def test_pca_matches_eigen_decomposition(spark, sf, xy):
    x, y = xy
    data = np.column_stack([x, y])
    corr = np.corrcoef(data, rowvar=False)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    got = ml_sales.sales_pca_report(spark, sf).collect()
    for j in range(2):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        loads = [r["carga"] for r in got if r["componente"] == j + 1]
        assert np.allclose(loads, v, atol=1e-6)
        ratio = [r["varianza_explicada"] for r in got if r["componente"] == j + 1][0]
        assert ratio == pytest.approx(vals[order[j]] / vals.sum(), rel=1e-6)


def test_personas_and_quadrants(spark, sf):
    personas = ml_sales.buyer_personas(spark, sf).collect()
    assert sum(r["filas"] for r in personas) == duckdb_rows(sf, "SELECT count(*) FROM ventas")[0][0]
    base = {c: np.mean([r[c] for r in personas]) for c in ("media_ingreso", "media_precio", "media_cantidad")}
    for r in personas:
        assert r["ingreso_alto"] == (r["media_ingreso"] > base["media_ingreso"])
        if r["persona"] == "Premium":
            assert r["ingreso_alto"] and r["precio_alto"]
    quads = ml_sales.centroid_quadrants(spark, sf).collect()
    n = sum(r["filas"] for r in quads)
    assert abs(sum(r["pc1"] * r["filas"] for r in quads) / n) < 1e-6
    assert abs(sum(r["pc2"] * r["filas"] for r in quads) / n) < 1e-6
    assert all(r["nivel"] == ("alto" if r["pc1"] > 0 else "bajo") for r in quads)


def test_member_models(spark, sf):
    split = ml_members.stratified_member_split(spark, sf).collect()
    by_class = {}
    for r in split:
        by_class.setdefault(r["clase"], []).append(r["conjunto"])
    for sets in by_class.values():
        assert sets.count("test") == int(np.floor(0.2 * len(sets) + 0.5))
    held = ml_members.membership_network(spark, sf).collect()
    acc = np.mean([r["clase_real"] == r["clase_predicha"] for r in held])
    assert acc >= 0.9
    probs = ml_members.membership_class_probabilities(spark, sf)
    per = probs.groupBy("id_miembro").agg(F.sum("probabilidad").alias("s"), F.count(F.lit(1)).alias("k"),
                                          F.sum(F.col("ganadora").cast("int")).alias("w")).collect()
    assert all(abs(r["s"] - 1) <= 1e-6 and r["w"] == 1 for r in per)
    loss = ml_members.network_loss_curve(spark, sf).collect()
    assert 0 < len(loss) <= 120 and loss[-1]["perdida"] <= loss[0]["perdida"]
    assert [r["iteracion"] for r in loss] == list(range(1, len(loss) + 1))
    scored = {r["id_miembro"]: r["clase_predicha"] for r in ml_members.model_save_and_score(spark, sf).collect()}
    top = {r["id_miembro"]: r["clase"] for r in probs.where("rango = 1").collect()}
    assert scored == top


def test_attendance_tree_and_stock_models(spark, sf):
    t = ml_members.attendance_tree_summary(spark, sf).first()
    assert 0 <= t["profundidad"] <= 5 and t["nodos"] % 2 == 1 and t["nodos"] <= 63
    assert t["accuracy"] >= max(t["regulares"], t["filas"] - t["regulares"]) / t["filas"]
    assert ml_members.tree_rules(spark, sf).count() >= 1
    rows = ml_members.stock_value_predictions(spark, sf).collect()
    lineal = {r["producto_id"] for r in rows if r["modelo"] == "lineal"}
    assert lineal == {r["producto_id"] for r in rows if r["modelo"] == "gbt"}
    assert all(r["error_abs"] == pytest.approx(round(abs(r["prediccion"] - r["valor_real"]), 2), abs=0.011)
               for r in rows)


def test_member_personas_laws(spark, sf):
    rows = ml_members.member_personas(spark, sf).collect()
    assert sum(r["filas"] for r in rows) == duckdb_rows(sf, "SELECT count(*) FROM miembros")[0][0]
    base_fee = np.mean([r["media_cuota"] for r in rows])
    base_months = np.mean([r["media_meses"] for r in rows])
    for r in rows:
        if r["perfil"] == "Cliente Premium":
            assert r["media_cuota"] > base_fee and r["media_meses"] > base_months
        assert r["cuota_alta"] == (r["media_cuota"] > base_fee)


def test_comparison_on_too_few_rows(spark, tmp_path):
    # made-up one-sale table: no split can give both sides two rows
    from ledgerline import tables
    import datetime as dt
    row = [(1, None, dt.datetime(2025, 1, 1), None, "p", "c", 2.0, 10.0, 0.0)]
    spark.createDataFrame(row, tables.VENTAS).write.parquet(str(tmp_path / "ventas.parquet"))
    out = ml_sales.regressor_comparison(spark, str(tmp_path)).collect()
    assert len(out) == 6 and all(r["r2"] is None and not r["mejor"] for r in out)


def _boosted(spark, d, rows):
    """A boosted regression on made-up numbers in which features act together, and its input."""
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(rows, d)), 1)
    y = x[:, 0] * x[:, 1] + 2 * x[:, -1] + (x.sum(axis=1) > 0)
    names = [f"x{i}" for i in range(d)]
    df = spark.createDataFrame([(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))],
                               f"id long, {', '.join(f'{n} double' for n in names)}, y double")
    return GBTRegressor(labelCol="y", maxIter=5, maxDepth=4, seed=1).fit(features.assemble(df, names)), df, names


def test_tree_shapley_values_equal_those_of_all_coalitions(spark):
    model, df, names = _boosted(spark, 3, 60)
    background = [tuple(r) for r in df.limit(9).select(*names).collect()]

    def score(rows):
        return model.transform(features.assemble(rows, names)).withColumnRenamed("prediction", "_f").drop("features")

    asked = df.where("id >= 40").select("id", *names)
    want = {(r.id, r.caracteristica): (r.valor, r.base) for r in shapley_values(asked, "id", names, background, score).collect()}
    got = {(r.id, r.caracteristica): (r.valor, r.base) for r in tree_shapley_values(asked, "id", names, background, model).collect()}
    assert got.keys() == want.keys() and len(got) == 60
    for key, pair in want.items():
        assert got[key] == pytest.approx(pair, abs=1e-9)


def test_tree_shapley_values_of_twelve_features_add_up(spark):
    model, df, names = _boosted(spark, 12, 200)
    background = [tuple(r) for r in df.limit(50).select(*names).collect()]
    total = tree_shapley_values(df, "id", names, background, model).groupBy("id").agg(
        (F.sum("valor") + F.first("base")).alias("total"))
    rows = model.transform(features.assemble(df, names)).join(total, "id").select("prediction", "total").collect()
    assert len(rows) == 200 and all(r.total == pytest.approx(r.prediction, abs=1e-9) for r in rows)


def test_stock_value_explanations_cover_the_catalog(spark, tables_dir):
    explained = ml_members.stock_value_explanations(spark, tables_dir)
    assert explained.count() == 3 * ml_members.stock_value_features(spark, tables_dir).count() > 0


def test_many_coalition_values_are_not_sent_through_the_driver(spark, monkeypatch):
    rows = spark.range(60).selectExpr("id", "double(id) as a", "double(id % 4) as b")

    def explained():
        out = shapley_values(rows, "id", ["a", "b"], [(1.0, 2.0), (3.0, 0.0)], lambda df: df.withColumn("_f", F.col("a") * F.col("b")))
        found = {(r.id, r.caracteristica): r.valor for r in out.collect()}
        return found, out._jdf.queryExecution().executedPlan().toString()

    few, _ = explained()
    monkeypatch.setattr("ledgerline.models.explain.SENT_WHOLE", 10)
    many, plan = explained()
    plan = plan.split("Initial Plan")[0]
    assert many == pytest.approx(few) and len(many) == 120
    # Only the four values of b are sent whole.
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1


def test_forest_tuning_grows_trees_on_counts_of_all_training_rows(spark, sf, monkeypatch):
    seen, grow = [], ml_sales.grow

    def watched(counts, *args, **kwargs):
        seen.append(counts.agg(F.count("*"), F.sum("filas")).first())
        return grow(counts, *args, **kwargs)

    monkeypatch.setattr(ml_sales, "grow", watched)
    rows = ml_sales.forest_tuning(spark, sf).collect()
    assert [(r.arboles, r.profundidad) for r in rows] == [(20, 5), (20, 10), (50, 5), (50, 10)]
    assert all(0.98 < r.auc_medio <= 1 for r in rows) and [r.auc_medio for r in rows if r.mejor] == [max(r.auc_medio for r in rows)]
    # Each fold's rest twice, then all training rows for the final forest.
    total = ml_sales._labelled_split(spark, sf, 0.3, 42)[0].count()
    assert len(seen) == 7 and seen[-1][1] == total and sum(s[1] for s in seen[:-1]) == 4 * total
    assert all(s[0] <= 3 * 2 * 32 * 32 for s in seen)
