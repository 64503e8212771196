"""Model jobs on sales: revenue regressions, the high-revenue classifiers, their
explanations, and sales segmentation."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.models import regression as rg
from ledgerline.models.clustering import centroids
from ledgerline.models.explain import shapley_values
from ledgerline.models.features import (
    assemble,
    for_iteration,
    category_index,
    high_revenue_rows,
    positive_probability,
    sales_points,
    standardizer,
)
from ledgerline.models.forests import grow, range_counts, roc_areas, with_draws
from ledgerline.models.moments import Moments, best_point, elastic_net, fit_line, moments_by, tune_elastic_net
from ledgerline.models.store import fitted
from ledgerline.operators.sampling import hash_split, uniform_hash
from ledgerline.session import materialize, work_folder
from ledgerline.sources.files import store_report, write_parquet

log = logging.getLogger("ledgerline.ml")

FEATURES = ["cantidad", "precio_unitario"]
TERMS = ["intercepto", "cantidad", "precio_unitario"]


# --------------------------------------------------------------------------
# Revenue regressions
# --------------------------------------------------------------------------

def revenue_simple_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of revenue on quantity over all complete sales."""
    p = sales_points(spark, root)
    model = rg.least_squares(p, ["cantidad"], "ingreso")
    s = model.summary
    return spark.createDataFrame(
        [(float(model.coefficients[0]), float(model.intercept), float(s.r2), int(s.numInstances))],
        "pendiente double, intercepto double, r2 double, filas bigint")


REVENUE_SIMPLE_FIT_SQL = """
WITH p AS (SELECT cantidad AS x, cantidad * precio_unitario AS y FROM ventas
           WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL)
SELECT coalesce(regr_slope(y, x), 0.0) AS pendiente,
       coalesce(regr_intercept(y, x), avg(y)) AS intercepto,
       CASE WHEN var_pop(x) > 0 THEN regr_r2(y, x) ELSE 0.0 END AS r2,
       count(*) AS filas
FROM p
"""


def revenue_multiple_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of revenue on quantity and unit price, as a coefficient table."""
    model = rg.least_squares(sales_points(spark, root), FEATURES, "ingreso")
    return rg.coefficient_table(spark, model, FEATURES, r2=float(model.summary.r2))


def revenue_ridge_fit(spark: SparkSession, root: str, penalty: float = 0.5) -> DataFrame:
    """Ridge fit of revenue on quantity and unit price (penalty 0.5, unscaled)."""
    model = rg.ridge_fit(sales_points(spark, root), FEATURES, "ingreso", penalty)
    return rg.coefficient_table(spark, model, FEATURES, with_r2=False)


def revenue_lasso_fit(spark: SparkSession, root: str, penalty: float = 0.5) -> DataFrame:
    """Lasso fit of revenue on quantity and unit price (penalty 0.5, unscaled)."""
    model = rg.lasso_fit(sales_points(spark, root), FEATURES, "ingreso", penalty)
    return rg.coefficient_table(spark, model, FEATURES, with_r2=False)


POLY_TERMS = ["x", "x2", "y", "xy", "y2"]


def revenue_polynomial_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of revenue on the degree-two terms of quantity and unit price."""
    fitted = rg.polynomial_pipeline(FEATURES, "ingreso").fit(sales_points(spark, root))
    model = fitted.stages[-1]
    return rg.coefficient_table(spark, model, POLY_TERMS, r2=float(model.summary.r2))


def _fold(folds: int = 3, seed: int = 42) -> Column:
    """A fold from a hash of the values, so that it does not depend on the files' layout."""
    return F.floor(uniform_hash(*FEATURES, "ingreso", seed=seed) * folds).cast("int")


def elastic_net_tuning(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Three-fold cross-validated R² of the elastic-net grid; the model refitted at the best point is stored.

    One aggregate over the sales serves all fits of the grid.
    """
    rows = sales_points(spark, root)
    folds = moments_by(rows.withColumn("parte", _fold()), [*FEATURES, "ingreso"], ["parte"])
    points = tune_elastic_net([folds[k] for k in sorted(folds)])
    best = best_point(points)
    model = LinearRegression(labelCol="ingreso", maxIter=100, regParam=points[best][0], elasticNetParam=points[best][1]).fit(
        rg.assembled(rows, FEATURES))
    path = store or work_folder(spark, "modelo_red_elastica")
    model.write().overwrite().save(path)
    store_report(spark, path, penalizacion=points[best][0], proporcion_l1=points[best][1], coeficientes=model.coefficients)
    return spark.createDataFrame([(r, a, m, i == best) for i, (r, a, m) in enumerate(points)],
                                 "penalizacion double, proporcion_l1 double, r2_medio double, mejor boolean")


def regressor_comparison(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Test R² of six revenue models on one reproducible 80/20 split; names the best.

    All fits and scores follow from one aggregate over the sales. Without two rows on
    each side no model is compared.
    """
    terms = {"x2": F.col("cantidad") ** 2, "xy": F.col("cantidad") * F.col("precio_unitario"), "y2": F.col("precio_unitario") ** 2}
    split = hash_split(sales_points(spark, root), "venta_id", 0.2, seed).withColumns({**terms, "parte": _fold()})
    parts = moments_by(split, [*FEATURES, *terms, "ingreso"], ["conjunto", "parte"])
    folds = [parts[k] for k in sorted(parts) if k[0] == "train"]
    train, test = Moments.merged(folds), Moments.merged(parts[k] for k in sorted(parts) if k[0] == "test")
    schema = "modelo string, r2 double, mejor boolean"
    names = ["lineal_simple", "lineal_multiple", "ridge", "lasso", "polinomial", "validacion_cruzada"]
    if train.n < 2 or test.n < 2:
        return spark.createDataFrame([(n, None, False) for n in names], schema)
    simple, both, every = (0, 5), (0, 1, 5), (0, 1, 2, 3, 4, 5)
    points = tune_elastic_net([f.of(both) for f in folds])
    penalty, share, _ = points[best_point(points)]
    fits = [(simple, fit_line(train.of(simple))), (both, fit_line(train.of(both))), (both, fit_line(train.of(both), l2=0.5)),
            (both, fit_line(train.of(both), l1=0.5)), (every, fit_line(train.of(every))),
            (both, elastic_net(train.of(both), penalty, share))]
    r2 = [line.r2(test.of(columns)) for columns, line in fits]
    best = max(range(len(r2)), key=lambda i: (r2[i] is not None, r2[i] or 0.0, -i))
    return spark.createDataFrame([(n, v, i == best) for i, (n, v) in enumerate(zip(names, r2))], schema)


# --------------------------------------------------------------------------
# High-revenue classifiers
# --------------------------------------------------------------------------

def _labelled_split(spark: SparkSession, root: str, test_fraction: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of the labelled sales, split by a hash of the sale id."""
    split = hash_split(high_revenue_rows(spark, root), "venta_id", test_fraction, seed)
    return tuple(split.where(F.col("conjunto") == side).drop("conjunto") for side in ("train", "test"))


def _points(df: DataFrame) -> DataFrame:
    return assemble(df, FEATURES, "features", invalid="error")


def _fit_once(train: DataFrame, estimator, kind: type):
    """The estimator's model of these rows; jobs on the same rows share one fit."""
    settings = {p.name: v for p, v in estimator.extractParamMap().items()}
    model, _ = fitted(train.select(*FEATURES, "etiqueta"), type(estimator).__name__, kind,
                      lambda rows: (estimator.fit(_points(for_iteration(rows))), {}), **settings)
    return model


def high_revenue_tree(spark: SparkSession, root: str, depth: int = 5, seed: int = 42,
                      store: str | None = None) -> DataFrame:
    """Gini decision tree (depth <= 5) for revenue above 50,000, scored on the 20% test rows.

    The tree is stored, with a report of its size and test accuracy.
    """
    train, test = _labelled_split(spark, root, 0.2, seed)
    tree = _fit_once(train, DecisionTreeClassifier(labelCol="etiqueta", featuresCol="features", maxDepth=depth,
                                                   impurity="gini", seed=seed), DecisionTreeClassificationModel)
    scored = tree.transform(_points(test)).select("venta_id", "etiqueta", F.col("prediction").cast("int").alias("prediccion"))
    accuracy = scored.agg(F.avg((F.col("etiqueta") == F.col("prediccion")).cast("double"))).first()[0]
    path = store or work_folder(spark, "modelo_arbol")
    tree.write().overwrite().save(path)
    store_report(spark, path, profundidad=tree.depth, nodos=tree.numNodes, exactitud=accuracy)
    return scored


def fit_high_revenue_forest(spark: SparkSession, root: str, trees: int = 50, depth: int = 5,
                            seed: int = 42):
    """Random forest on the 70% training rows; returns (model, scored test rows)."""
    train, test = _labelled_split(spark, root, 0.3, seed)
    forest = _fit_once(train, RandomForestClassifier(labelCol="etiqueta", featuresCol="features", numTrees=trees,
                                                     maxDepth=depth, seed=seed), RandomForestClassificationModel)
    prob = positive_probability()
    scored = forest.transform(_points(test)).select(
        "venta_id", "etiqueta", prob.alias("probabilidad"),
        (prob > F.lit(0.5)).cast("int").alias("prediccion"))
    return forest, scored


def high_revenue_forest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Forest probability of high revenue on the 30% test rows; the model is stored."""
    forest, scored = fit_high_revenue_forest(spark, root)
    path = store or work_folder(spark, "modelo_bosque")
    forest.write().overwrite().save(path)
    auc = BinaryClassificationEvaluator(labelCol="etiqueta", rawPredictionCol="probabilidad",
                                        metricName="areaUnderROC").evaluate(scored)
    store_report(spark, path, area_roc=auc)
    return scored


def classifier_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (actual, predicted) pairs of the forest on its test rows."""
    _, scored = fit_high_revenue_forest(spark, root)
    return scored.groupBy(F.col("etiqueta").alias("real"), F.col("prediccion").alias("predicha")) \
        .agg(F.count(F.lit(1)).alias("filas"))


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity-based importance of each feature in the forest."""
    forest, _ = fit_high_revenue_forest(spark, root)
    imp = forest.featureImportances.toArray()
    return spark.createDataFrame([(f, float(imp[i])) for i, f in enumerate(FEATURES)],
                                 "caracteristica string, importancia double")


def forest_tuning(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Three-fold cross-validated ROC area over trees {20, 50} x depth {5, 10}; the best point is refitted.

    All forests are grown on the same counts of sales, and a forest of 20 trees is the first 20 of 50.
    """
    sizes, shallow, deep, folds = (20, 50), 5, 10, 3
    fold = F.floor(uniform_hash("venta_id", *FEATURES, seed=seed) * folds).cast("int")
    train = _labelled_split(spark, root, 0.3, seed)[0].withColumn("parte", fold)
    counts = materialize(range_counts(train, FEATURES, "etiqueta", "parte"))
    counts = _points(with_draws(counts, max(sizes), seed)).coalesce(1).persist()

    def fold_areas(part: int) -> dict[tuple[int, int], float]:
        rest, held = counts.where(F.col("parte") != part), counts.where(F.col("parte") == part)
        large = grow(rest, "etiqueta", max(sizes), deep)
        forests = {shallow: grow(rest, "etiqueta", max(sizes), shallow, deeper=large), deep: large}
        found = {depth: roc_areas(forest, sizes, held, "etiqueta") for depth, forest in forests.items()}
        return {(n, depth): found[depth][i] for i, n in enumerate(sizes) for depth in forests}

    try:
        counts.count()  # Kept before the fits ask for it at the same time.
        with ThreadPoolExecutor(folds) as pool:
            areas = list(pool.map(fold_areas, range(folds)))
        means = {point: sum(found[point] for found in areas) / folds for point in areas[0]}
        best = max(means, key=means.get)
        forest = grow(counts, "etiqueta", *best)
    finally:
        counts.unpersist()
    log.info("forest tuning: best %s trees of depth %s refitted on all training rows, %s nodes", *best, sum(t.numNodes for t in forest))
    return spark.createDataFrame([(*point, mean, point == best) for point, mean in means.items()],
                                 "arboles int, profundidad int, auc_medio double, mejor boolean")


def fit_high_revenue_boosted(spark: SparkSession, root: str, seed: int = 42):
    """Boosted trees on the 80% training rows of every sale; returns (model, training rows, test rows)."""
    train, test = _labelled_split(spark, root, 0.2, seed)
    estimator = GBTClassifier(labelCol="etiqueta", featuresCol="features", seed=seed)
    return _fit_once(train, estimator, GBTClassificationModel), train, test


def high_revenue_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Boosted-tree probability of high revenue on the 20% test rows."""
    model, _, test = fit_high_revenue_boosted(spark, root)
    prob = positive_probability()
    return model.transform(_points(test)).select(
        "venta_id", "etiqueta", prob.alias("puntuacion"), (prob > F.lit(0.5)).cast("int").alias("prediccion"))


def shapley_explanations(spark: SparkSession, root: str, background_rows: int = 100,
                         seed: int = 42, store: str | None = None) -> DataFrame:
    """Exact Shapley values of quantity and price for every test sale under the boosted model.

    The background is a reproducible sample of up to 100 training rows (a
    hash-ordered top-k, so bounded). The values are stored, with a report of the mean
    absolute value of each feature.
    """
    model, train, test = fit_high_revenue_boosted(spark, root, seed)
    background = [tuple(r) for r in train.orderBy(uniform_hash("venta_id", *FEATURES, seed=seed)).select(*FEATURES)
                  .limit(background_rows).collect()]

    def score(df: DataFrame) -> DataFrame:
        return model.transform(_points(df)).withColumn("_f", positive_probability())

    path = store or work_folder(spark, "explicaciones")
    write_parquet(shapley_values(test.select("venta_id", *FEATURES), "venta_id", FEATURES, background, score), path)
    explained = spark.read.parquet(path)
    store_report(spark, path, **{r.caracteristica: r.media_abs for r in shapley_summary(explained).collect()})
    return explained


def shapley_summary(explanations: DataFrame) -> DataFrame:
    """Mean absolute Shapley value per feature."""
    return explanations.groupBy("caracteristica").agg(F.avg(F.abs("valor")).alias("media_abs"))


def shapley_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute Shapley value per feature of the boosted high-revenue model."""
    return shapley_summary(shapley_explanations(spark, root))


# --------------------------------------------------------------------------
# Segmentation
# --------------------------------------------------------------------------

POINT_COLS = ["cantidad", "precio_unitario", "ingreso"]


def sales_kmeans_segments(spark: SparkSession, root: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means (k=3) of sales on unscaled (quantity, price, revenue), profiled and labelled.

    Clusters are renumbered by ascending mean revenue; the top one is
    'Estratégico', the highest mean price among the rest 'Premium' (unless the
    strategic cluster also has it), the others 'Operativo'.
    """
    schema = ("cluster int, filas bigint, media_cantidad double, media_precio double, "
              "media_ingreso double, etiqueta string")
    points = for_iteration(assemble(sales_points(spark, root), POINT_COLS, "features",
                                    invalid="error")).persist()
    try:
        if points.limit(k).count() < k:
            return spark.createDataFrame([], schema)
        model = KMeans(k=k, seed=seed, featuresCol="features").fit(points)
        assigned = model.transform(points)
        silhouette = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(assigned)
        log.info("sales k-means: silhouette %.4f", silhouette)
        profile = assigned.groupBy("prediction").agg(
            F.count(F.lit(1)).alias("filas"), F.avg("cantidad").alias("media_cantidad"),
            F.avg("precio_unitario").alias("media_precio"), F.avg("ingreso").alias("media_ingreso")).collect()
    finally:
        points.unpersist()
    rows = sorted(profile, key=lambda r: r["media_ingreso"])
    top_ing = max(r["media_ingreso"] for r in rows)
    top_price = max(r["media_precio"] for r in rows)
    out = []
    for i, r in enumerate(rows):
        label = ("Estratégico" if r["media_ingreso"] == top_ing else
                 "Premium" if r["media_precio"] == top_price else "Operativo")
        out.append((i, r["filas"], r["media_cantidad"], r["media_precio"], r["media_ingreso"], label))
    return spark.createDataFrame(out, schema)


def kmeans_elbow(spark: SparkSession, root: str, ks: range = range(2, 9), seed: int = 1,
                 parallelism: int = 4) -> DataFrame:
    """Within-cluster sum of squares of sales k-means for each k.

    The input is cached once and the fits run as concurrent Spark jobs
    (``parallelism`` at a time), each fit being deterministic for its seed.
    """
    points = for_iteration(assemble(sales_points(spark, root), POINT_COLS, "features",
                                    invalid="error")).select("features").persist()

    def cost(k: int) -> tuple[int, float]:
        return k, float(KMeans(k=k, seed=seed).fit(points).summary.trainingCost)

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            costs = list(pool.map(cost, ks))
    finally:
        points.unpersist()
    return spark.createDataFrame(costs, "k int, costo double")


def category_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Squared-Euclidean silhouette of sales grouped by category (fixed assignment)."""
    v = tables.load(spark, root, "ventas").where(
        F.col("categoria").isNotNull() & F.col("cantidad").isNotNull() & F.col("precio_unitario").isNotNull())
    indexed = category_index(v, "categoria", "cluster", invalid="error").transform(v)
    points = assemble(indexed, FEATURES, "features", invalid="error")
    stats = points.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("cluster").alias("k")).first()
    silueta = None
    if stats["k"] >= 2:
        silueta = float(ClusteringEvaluator(predictionCol="cluster", distanceMeasure="squaredEuclidean")
                        .evaluate(points))
    calidad = ("buena" if silueta is not None and silueta > 0.5 else
               "aceptable" if silueta is not None and silueta > 0.2 else "débil")
    return spark.createDataFrame([(silueta, stats["n"], calidad)], "silueta double, filas bigint, calidad string")


CATEGORY_SILHOUETTE_SQL = """
WITH p AS (SELECT row_number() OVER () AS pid, categoria AS c, cantidad AS x, precio_unitario AS y
           FROM ventas
           WHERE categoria IS NOT NULL AND cantidad IS NOT NULL AND precio_unitario IS NOT NULL),
s AS (SELECT c, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x + y * y) AS q FROM p GROUP BY c),
d AS (SELECT p.pid, p.c AS pc, s.c AS oc, s.n,
             (s.n * (p.x * p.x + p.y * p.y) - 2 * (p.x * s.sx + p.y * s.sy) + s.q) AS tot
      FROM p, s),
ab AS (SELECT pid,
              max(CASE WHEN pc = oc AND n > 1 THEN tot / (n - 1) END) AS a,
              max(CASE WHEN pc = oc THEN n END) AS own_n,
              min(CASE WHEN pc <> oc THEN tot / n END) AS b
       FROM d GROUP BY pid),
sv AS (SELECT CASE WHEN own_n = 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
                   ELSE (b - a) / greatest(a, b) END AS s FROM ab),
k AS (SELECT count(*) AS k FROM s)
SELECT CASE WHEN k >= 2 THEN avg(s) END AS silueta, count(*) AS filas,
       CASE WHEN k >= 2 AND avg(s) > 0.5 THEN 'buena'
            WHEN k >= 2 AND avg(s) > 0.2 THEN 'aceptable' ELSE 'débil' END AS calidad
FROM sv, k GROUP BY k
"""


def _oriented_pca(scaled: DataFrame, k: int = 2):
    """PCA on a standardised vector column; each component's largest-magnitude
    loading is made positive. Returns (model, signs, loadings, explained)."""
    model = PCA(k=k, inputCol="z", outputCol="pca").fit(scaled)
    pc = model.pc.toArray()
    signs = []
    for j in range(k):
        col = pc[:, j]
        idx = max(range(len(col)), key=lambda i: abs(col[i]))
        signs.append(-1.0 if col[idx] < 0 else 1.0)
    loadings = [[float(pc[i, j] * signs[j]) for i in range(pc.shape[0])] for j in range(k)]
    return model, signs, loadings, [float(v) for v in model.explainedVariance.toArray()]


def _standardised(df: DataFrame, cols: list[str]) -> DataFrame:
    assembler, scaler = standardizer(cols, "z")
    raw = assembler.transform(for_iteration(df))
    return scaler.fit(raw).transform(raw)


def sales_pca_report(spark: SparkSession, root: str) -> DataFrame:
    """Explained-variance ratios and loadings of the first two principal components
    of standardised quantity, price and revenue."""
    scaled = _standardised(sales_points(spark, root), POINT_COLS)
    _, _, loadings, explained = _oriented_pca(scaled)
    rows = [(j + 1, v, loadings[j][i], explained[j]) for j in range(2) for i, v in enumerate(POINT_COLS)]
    return spark.createDataFrame(rows, "componente int, variable string, carga double, varianza_explicada double")


def segment(df: DataFrame, cols: list[str], k: int = 3, seed: int = 42) -> DataFrame:
    """Scale, project on two oriented principal components and cluster with k-means.

    Adds ``pc1``, ``pc2`` and ``cluster``. Clusters are renumbered by the
    ascending mean of the last column in ``cols`` so that ids are stable.
    """
    scaled = _standardised(df, cols).persist()
    try:
        pca, signs, _, _ = _oriented_pca(scaled)
        projected = pca.transform(scaled)
        arr = vector_to_array("pca")
        projected = projected.withColumn("pc1", arr[0] * F.lit(signs[0])) \
            .withColumn("pc2", arr[1] * F.lit(signs[1]))
        projected = materialize(assemble(projected, ["pc1", "pc2"], "pcv", invalid="error"))
    finally:
        scaled.unpersist()
    km = KMeans(k=k, seed=seed, featuresCol="pcv", predictionCol="_raw_cluster").fit(projected)
    assigned = km.transform(projected)
    order = assigned.groupBy("_raw_cluster").agg(F.avg(cols[-1]).alias("_m")).collect()
    ranking = {r["_raw_cluster"]: i for i, r in enumerate(sorted(order, key=lambda r: (r["_m"], r["_raw_cluster"])))}
    mapping = F.create_map(*[x for pair in ((F.lit(a), F.lit(b)) for a, b in ranking.items()) for x in pair])
    return assigned.withColumn("cluster", mapping[F.col("_raw_cluster")].cast("int"))


def buyer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every sale (missing measures read as 0) with its PCA projection and cluster."""
    pts = sales_points(spark, root, nulls="zero", keep=["cliente_id"])
    return segment(pts, ["cantidad", "precio_unitario", "ingreso"])


def persona_table(spark: SparkSession, profile: list, names: list[str], rule, schema: str) -> DataFrame:
    baseline = {n: sum(r[n] for r in profile) / len(profile) for n in names}
    rows = []
    for r in sorted(profile, key=lambda r: r["cluster"]):
        flags = [r[n] > baseline[n] for n in names]
        rows.append((r["cluster"], r["filas"], *[r[n] for n in names], *flags, rule(r, baseline)))
    return spark.createDataFrame(rows, schema)


def buyer_personas(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster: mean quantity, price and revenue, high/low flags against the
    mean of cluster means, and the persona."""
    return _personas(spark, buyer_segments(spark, root))


def _personas(spark: SparkSession, seg: DataFrame) -> DataFrame:
    profile = seg.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("filas"), F.avg("cantidad").alias("media_cantidad"),
        F.avg("precio_unitario").alias("media_precio"), F.avg("ingreso").alias("media_ingreso")).collect()
    names = ["media_ingreso", "media_precio", "media_cantidad"]

    def persona(r, b):
        if r["media_ingreso"] > b["media_ingreso"] and r["media_precio"] > b["media_precio"]:
            return "Premium"
        if r["media_ingreso"] < b["media_ingreso"] and r["media_cantidad"] > b["media_cantidad"]:
            return "Cazador de Ofertas"
        return "Estándar"

    table = persona_table(spark, [r.asDict() for r in profile], names, persona,
                           "cluster int, filas bigint, media_ingreso double, media_precio double, "
                           "media_cantidad double, ingreso_alto boolean, precio_alto boolean, "
                           "cantidad_alta boolean, persona string")
    return table.select("cluster", "filas", "media_cantidad", "media_precio", "media_ingreso",
                        "ingreso_alto", "precio_alto", "cantidad_alta", "persona")


#: Marketing actions for each persona.
RECOMMENDATIONS = {
    "Premium": "Productos premium; Programas VIP",
    "Cazador de Ofertas": "Descuentos; Promociones",
    "Estándar": "Estrategias mixtas",
}


def persona_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with its buyer persona and the actions recommended for it."""
    seg = buyer_segments(spark, root)
    actions = F.create_map(*[F.lit(x) for pair in RECOMMENDATIONS.items() for x in pair])
    return seg.join(_personas(spark, seg).select("cluster", "persona"), "cluster").select(
        "venta_id", "cliente_id", "cluster", "persona", actions[F.col("persona")].alias("recomendaciones"))


def sales_cluster_centres(spark: SparkSession, root: str, k: int = 3, seed: int = 42,
                          store: str | None = None) -> DataFrame:
    """Store the centres of the sales clusters, with the rows nearest to each and their squared distances."""
    names = ["centro_cantidad", "centro_precio", "centro_ingreso"]
    points = for_iteration(assemble(sales_points(spark, root), POINT_COLS, "features", invalid="error")).persist()
    path = store or work_folder(spark, "centros_ventas")
    try:
        if points.limit(k).count() < k:
            centres = spark.createDataFrame([], "cluster int, " + ", ".join(f"{n} double" for n in names)
                                            + ", filas bigint, costo double")
        else:
            model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6).fit(points)
            placed = model.transform(points).withColumnRenamed("prediction", "cluster").join(
                centroids(spark, model, names), "cluster")
            squared = sum((F.col(p) - F.col(c)) ** 2 for p, c in zip(POINT_COLS, names))
            centres = placed.groupBy(*names).agg(F.count("*").alias("filas"), F.sum(squared).alias("costo")).select(
                (F.row_number().over(Window.orderBy("centro_ingreso", *names[:2])) - 1).alias("cluster"),
                *names, "filas", "costo")
        centres.write.mode("overwrite").parquet(path)
    finally:
        points.unpersist()
    return spark.read.parquet(path)


def centroid_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Quadrant of each buyer cluster in the plane of the first two components."""
    seg = buyer_segments(spark, root)
    c = seg.groupBy("cluster").agg(F.count(F.lit(1)).alias("filas"), F.avg("pc1").alias("pc1"),
                                   F.avg("pc2").alias("pc2"))
    nivel = F.when(F.col("pc1") > 0, F.lit("alto")).otherwise(F.lit("bajo"))
    direccion = F.when(F.col("pc2") > 0, F.lit("positivo")).otherwise(F.lit("negativo"))
    return c.select("cluster", "filas", "pc1", "pc2", nivel.alias("nivel"), direccion.alias("direccion"),
                    F.concat_ws(" / ", nivel, direccion).alias("cuadrante"))
