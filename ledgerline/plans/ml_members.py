"""Model jobs on gym members and the product catalog: membership network and
its probabilities, attendance trees, stratified splits, k-fold fee scores,
member segments and stock-value predictions."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions import decode_labels, stock_value
from ledgerline.models import regression as rg
from ledgerline.models.explain import tree_shapley_values
from ledgerline.models.features import assemble, category_index, for_iteration, index_alphabetical
from ledgerline.models.store import fitted
from ledgerline.operators.sampling import hash_split, stratified_split, uniform_hash
from ledgerline.operators.windows import ordered_running
from ledgerline.plans.etl import PRODUCT_CATALOG_ETL_SQL, cleaned_catalog
from ledgerline.plans.ml_sales import persona_table, segment
from ledgerline.session import materialize, work_folder
from ledgerline.sources.files import store_report
from ledgerline.sources.versions import replace_table

log = logging.getLogger("ledgerline.ml")

NETWORK_FEATURES = ["peso", "altura", "edad", "meses_inscrito", "precio_mensual"]
HIDDEN_LAYERS = (32, 16)


def eligible_members(spark: SparkSession, root: str) -> DataFrame:
    """Members with all five network features present."""
    m = tables.load(spark, root, "miembros")
    cond = F.lit(True)
    for c in NETWORK_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return m.where(cond)


def stratified_member_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Hold out round(20%) of each membership type (null is one class)."""
    split = stratified_split(eligible_members(spark, root), "id_miembro", "tipo_membresia", 0.2, seed)
    return split.select("id_miembro", F.col("tipo_membresia").alias("clase"), "conjunto")


class MembershipNetwork:
    """The fitted membership classifier: label index, pipeline, training losses and held-out rows.

    Jobs on the same members share one fit, which the model store keeps.
    """

    def __init__(self, spark: SparkSession, root: str, iterations: int = 120, seed: int = 42):
        members = eligible_members(spark, root)
        self.indexer = category_index(members, "tipo_membresia", "label", invalid="keep")
        self.labels = list(self.indexer.labels)
        indexed = self.indexer.transform(members)
        split = materialize(stratified_split(indexed, "id_miembro", "tipo_membresia", 0.2, seed))
        self.train = split.where(F.col("conjunto") == "train")
        self.test = split.where(F.col("conjunto") == "test")
        self.eligible = split
        self.layers = [len(NETWORK_FEATURES), *HIDDEN_LAYERS, len(self.labels) + 1]

        def fit(rows: DataFrame) -> tuple[PipelineModel, dict]:
            model = Pipeline(stages=[
                VectorAssembler(inputCols=NETWORK_FEATURES, outputCol="_raw", handleInvalid="error"),
                StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
                MultilayerPerceptronClassifier(layers=self.layers, maxIter=iterations, seed=seed,
                                               labelCol="label", featuresCol="features")]).fit(rows)
            summary = model.stages[-1].summary
            history = (summary() if callable(summary) else summary).objectiveHistory
            return model, {"history": [float(v) for v in history]}

        self.model, figures = fitted(self.train.select("id_miembro", *NETWORK_FEATURES, "label"), "red_membresia",
                                     PipelineModel, fit, layers=self.layers, iterations=iterations, seed=seed)
        self.history: list[float] = figures["history"]

    def class_name(self, col: str):
        return decode_labels(col, dict(enumerate(self.labels)))


def membership_network(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Held-out members with their real and predicted membership type.

    The network is stored, with a report of its accuracy on these members.
    """
    net = MembershipNetwork(spark, root)
    scored = net.model.transform(net.test)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(scored)
    path = store or work_folder(spark, "red_membresia")
    net.model.write().overwrite().save(path)
    store_report(spark, path, exactitud=acc)
    return scored.select("id_miembro", F.col("tipo_membresia").alias("clase_real"),
                         net.class_name("prediction").alias("clase_predicha"))


def membership_class_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Ranked probability of every membership type for each eligible member."""
    net = MembershipNetwork(spark, root)
    scored = net.model.transform(net.eligible)
    # The network keeps a last output for members without a type; it is a class only if there are any.
    untyped = not net.eligible.where(F.col("tipo_membresia").isNull()).isEmpty()
    chances = F.slice(vector_to_array("probability"), 1, len(net.labels) + untyped)
    ranked = F.sort_array(F.transform(chances, lambda p, i: F.struct((-p).alias("menos"), i.alias("pos"))))
    return scored.select("id_miembro", F.posexplode(ranked).alias("lugar", "c")).select(
        "id_miembro", net.class_name("c.pos").alias("clase"), (-F.col("c.menos")).alias("probabilidad"),
        (F.col("lugar") + 1).alias("rango"), (F.col("lugar") == 0).alias("ganadora"))


def network_loss_curve(spark: SparkSession, root: str) -> DataFrame:
    """Training loss after each optimisation iteration of the membership network.

    The optimiser's history starts with the loss before the first iteration;
    that entry is left out. It may also hold a few states beyond the last iteration,
    of which only the final loss counts.
    """
    net = MembershipNetwork(spark, root)
    history = net.history
    iterations = net.model.stages[-1].getMaxIter()
    losses = history[1:] if len(history) <= iterations + 1 else [*history[1:iterations], history[-1]]
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(losses)],
                                 "iteracion int, perdida double")


def model_save_and_score(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the fitted network pipeline, reload it and score every eligible member."""
    net = MembershipNetwork(spark, root)
    path = store or work_folder(spark, "modelo_membresia")
    net.model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    scored = loaded.transform(net.eligible)
    return scored.select("id_miembro", net.class_name("prediction").alias("clase_predicha"),
                         F.array_max(vector_to_array("probability")).alias("probabilidad"))


# --------------------------------------------------------------------------
# Attendance tree
# --------------------------------------------------------------------------

TREE_FEATURES = ["peso", "precio_mensual"]


def _attendance_tree(spark: SparkSession, root: str, depth: int = 5):
    m = tables.load(spark, root, "miembros").where(F.col("peso").isNotNull() & F.col("precio_mensual").isNotNull())
    data = for_iteration(assemble(m.withColumn("label", F.col("asiste_regularmente").cast("double")),
                                  TREE_FEATURES, "features", invalid="error")).persist()
    tree = DecisionTreeClassifier(maxDepth=depth, impurity="gini", labelCol="label", seed=42).fit(data)
    return tree, data


def attendance_tree_summary(spark: SparkSession, root: str) -> DataFrame:
    """Depth, node count, rows, regular attendees and training accuracy of the tree."""
    tree, data = _attendance_tree(spark, root)
    try:
        counts = data.agg(F.count(F.lit(1)).alias("filas"), F.sum("label").alias("regulares")).first()
        acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(tree.transform(data))
    finally:
        data.unpersist()
    return spark.createDataFrame(
        [(tree.depth, tree.numNodes, counts["filas"], int(counts["regulares"] or 0), float(acc))],
        "profundidad int, nodos int, filas bigint, regulares bigint, accuracy double")


def tree_rules(spark: SparkSession, root: str) -> DataFrame:
    """The attendance tree's split rules, one text line per row, with feature names."""
    tree, data = _attendance_tree(spark, root)
    data.unpersist()
    text = tree.toDebugString
    for i, name in enumerate(TREE_FEATURES):
        text = text.replace(f"feature {i} ", f"{name} ")
    lines = [ln for ln in text.splitlines() if ln.strip()]
    return spark.createDataFrame(list(enumerate(lines, 1)), "linea int, regla string")


# --------------------------------------------------------------------------
# Five-fold fee scores
# --------------------------------------------------------------------------

def fee_kfold_scores(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """R² of a line of monthly fee on weight, for each of five contiguous folds.

    Rows are numbered by member id with a distributed running count; each
    fold's training line comes from the totals minus the fold's own sums
    (five rows of sums), and its residuals are then summed in one pass.
    """
    m = tables.load(spark, root, "miembros").where(F.col("peso").isNotNull() & F.col("precio_mensual").isNotNull()) \
        .select("id_miembro", F.col("peso").alias("x"), F.col("precio_mensual").alias("y"))
    placed = ordered_running(m.withColumn("_g", F.lit(0)), ["_g"], [F.col("id_miembro")], position="pos")
    n = placed.count()
    q, r = divmod(n, folds)
    edge = r * (q + 1)
    fold = F.when(F.col("pos") < edge, F.floor(F.col("pos") / (q + 1)) + 1) \
        .otherwise(F.lit(r) + F.floor((F.col("pos") - edge) / max(q, 1)) + 1).cast("int")
    rows = materialize(placed.withColumn("fold", fold).select("fold", "x", "y"))
    sums = {s["fold"]: s for s in rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy")).collect()}
    if not sums:
        return spark.createDataFrame([], "fold int, filas long, r2 double")
    tot = {k: sum(s[k] for s in sums.values()) for k in ("n", "sx", "sy", "sxx", "sxy")}
    lines = {}
    for f, s in sums.items():
        tn, tsx, tsy = tot["n"] - s["n"], tot["sx"] - s["sx"], tot["sy"] - s["sy"]
        tsxx, tsxy = tot["sxx"] - s["sxx"], tot["sxy"] - s["sxy"]
        den = tn * tsxx - tsx * tsx
        slope = (tn * tsxy - tsx * tsy) / den if tn > 0 and den != 0 else 0.0
        lines[f] = (slope, (tsy - slope * tsx) / tn if tn > 0 else 0.0)
    a = F.create_map(*[x for f, (b, c) in lines.items() for x in (F.lit(f), F.lit(c))])
    b = F.create_map(*[x for f, (s, _) in lines.items() for x in (F.lit(f), F.lit(s))])
    resid = F.col("y") - (a[F.col("fold")] + b[F.col("fold")] * F.col("x"))
    per_fold = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("filas"),
                                        F.sum(resid * resid).alias("ssr"), F.var_pop("y").alias("vy"))
    r2 = F.when(F.col("vy") > 0, F.lit(1.0) - F.col("ssr") / (F.col("vy") * F.col("filas")))
    return per_fold.select("fold", "filas", r2.alias("r2")).orderBy("fold")


FEE_KFOLD_SCORES_SQL = """
WITH m AS (SELECT id_miembro, peso AS x, precio_mensual AS y,
                  row_number() OVER (ORDER BY id_miembro) - 1 AS pos,
                  count(*) OVER () AS n
           FROM miembros WHERE peso IS NOT NULL AND precio_mensual IS NOT NULL),
f AS (SELECT x, y, CAST(CASE WHEN pos < (n % 5) * (n // 5 + 1) THEN pos // (n // 5 + 1) + 1
                 ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1)) // (n // 5) + 1 END AS INTEGER) AS fold
      FROM m),
fit AS (SELECT a.fold, regr_slope(b.y, b.x) AS s, regr_intercept(b.y, b.x) AS i
        FROM (SELECT DISTINCT fold FROM f) a JOIN f b ON b.fold <> a.fold GROUP BY a.fold)
SELECT f.fold, count(*) AS filas,
       CASE WHEN var_pop(f.y) > 0
            THEN 1 - sum((f.y - (fit.i + fit.s * f.x)) * (f.y - (fit.i + fit.s * f.x))) / (var_pop(f.y) * count(*))
       END AS r2
FROM f JOIN fit ON f.fold = fit.fold GROUP BY f.fold ORDER BY f.fold
"""


# --------------------------------------------------------------------------
# Member segments
# --------------------------------------------------------------------------

def _member_segments(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Every member with a cluster, and the description of the clusters."""
    m = tables.load(spark, root, "miembros").fillna({"peso": 0.0, "precio_mensual": 0.0}) \
        .select("id_miembro", "peso", "precio_mensual", F.col("meses_inscrito").cast("double"))
    seg = segment(m, ["peso", "precio_mensual", "meses_inscrito"])
    profile = seg.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("filas"), F.avg("peso").alias("media_peso"),
        F.avg("precio_mensual").alias("media_cuota"), F.avg("meses_inscrito").alias("media_meses")).collect()
    names = ["media_peso", "media_cuota", "media_meses"]

    def perfil(r, b):
        if r["media_cuota"] > b["media_cuota"] and r["media_meses"] > b["media_meses"]:
            return "Cliente Premium"
        if r["media_cuota"] < b["media_cuota"] and r["media_meses"] < b["media_meses"]:
            return "Cliente Nuevo"
        return "Cliente Estándar"

    return seg, persona_table(spark, [r.asDict() for r in profile], names, perfil,
                              "cluster int, filas bigint, media_peso double, media_cuota double, "
                              "media_meses double, peso_alto boolean, cuota_alta boolean, antiguo boolean, "
                              "perfil string")


def member_personas(spark: SparkSession, root: str) -> DataFrame:
    """Member clusters by weight, fee and tenure, described as premium, new or standard."""
    return _member_segments(spark, root)[1]


#: What to offer to each member profile.
MEMBER_ACTIONS = {
    "Cliente Premium": "Programas VIP; Entrenador personal",
    "Cliente Nuevo": "Promociones; Seguimiento inicial",
    "Cliente Estándar": "Planes mixtos",
}


def member_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Every member with the profile of their segment and the actions recommended for it."""
    seg, profiles = _member_segments(spark, root)
    actions = F.create_map(*[F.lit(x) for pair in MEMBER_ACTIONS.items() for x in pair])
    return seg.join(profiles.select("cluster", "perfil"), "cluster").select(
        "id_miembro", "cluster", "perfil", actions[F.col("perfil")].alias("recomendaciones"))


# --------------------------------------------------------------------------
# Stock value of catalog products
# --------------------------------------------------------------------------

def stock_value_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Model inputs of the cleaned catalog, with categories as codes in alphabetical order.

    The code book, one row per category with its code, is stored in ``store``.
    """
    rows = cleaned_catalog(spark, root)[0].where("precio IS NOT NULL AND inventario IS NOT NULL AND categoria IS NOT NULL")
    codes = spark.createDataFrame([(name, code) for code, name in enumerate(index_alphabetical(rows, "categoria").labels)],
                                  "categoria string, codigo int")
    book = replace_table(codes, store or work_folder(spark, "codigos_categoria"))
    return rows.join(book, "categoria").select(
        "producto_id", "precio", "inventario", F.col("codigo").alias("categoria_codigo"), stock_value().alias("valor_inventario"))


STOCK_VALUE_FEATURES_SQL = f"""
WITH c AS (SELECT * FROM ({PRODUCT_CATALOG_ETL_SQL}) WHERE precio IS NOT NULL AND inventario IS NOT NULL)
SELECT producto_id, precio, inventario, CAST(dense_rank() OVER (ORDER BY categoria) - 1 AS INTEGER) AS categoria_codigo,
       precio * inventario AS valor_inventario
FROM c
"""


def stock_value_predictions(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Held-out stock-value predictions of a penalised linear model and boosted trees."""
    catalog, _ = cleaned_catalog(spark, root)
    rows = catalog.where(F.col("precio").isNotNull() & F.col("inventario").isNotNull()
                         & F.col("categoria").isNotNull()).withColumn("valor", stock_value())
    indexed = category_index(rows, "categoria", "cat_idx", invalid="keep").transform(rows)
    data = materialize(for_iteration(assemble(hash_split(indexed, "producto_id", 0.25, seed),
                                  ["precio", "inventario", "cat_idx"], "features", invalid="error")))
    train, test = data.where(F.col("conjunto") == "train"), data.where(F.col("conjunto") == "test")
    models = {
        "lineal": LinearRegression(labelCol="valor", regParam=0.1, maxIter=50),
        "gbt": GBTRegressor(labelCol="valor", maxIter=30, maxDepth=4, seed=seed),
    }
    parts = []
    for name, est in models.items():
        pred = est.fit(train).transform(test)
        log.info("%s: MAE %.2f, R2 %.4f", name, rg.mae_score(pred, "valor"), rg.r2_score(pred, "valor"))
        parts.append(rg.residuals(pred, "valor").select(
            F.lit(name).alias("modelo"), "producto_id", "valor_real", "prediccion", "error_abs"))
    return parts[0].unionByName(parts[1])


def stock_value_explanations(spark: SparkSession, root: str, background_rows: int = 100, seed: int = 42) -> DataFrame:
    """How far price, stock and category move each product's predicted stock value from ``base``.

    ``base`` is the mean prediction for a sample of up to ``background_rows`` products. Base and
    values of a product add up to the prediction of boosted trees fitted on the whole cleaned
    catalog. An empty catalog gives no rows.
    """
    inputs = ["precio", "inventario", "categoria_codigo"]
    products = materialize(stock_value_features(spark, root))
    sample = products.orderBy(uniform_hash("producto_id", seed=seed), *inputs).select(*inputs).limit(background_rows)
    background = [tuple(row) for row in sample.collect()]
    if not background:
        return spark.createDataFrame([], "producto_id bigint, caracteristica string, valor double, base double")
    model = GBTRegressor(labelCol="valor_inventario", maxIter=30, maxDepth=4, seed=seed).fit(
        for_iteration(assemble(products, inputs)))
    return tree_shapley_values(products, "producto_id", inputs, background, model)
