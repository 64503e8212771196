"""Feature preparation: model inputs from the sales and member tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import PolynomialExpansion, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions import over_threshold_label, revenue

#: Revenue above which a sale counts as high revenue.
HIGH_REVENUE = 50000.0

#: Rows that a task sorts and keeps, on average, before a model input is dealt out to more tasks.
ROWS_EACH = 1_000_000


def for_iteration(df: DataFrame) -> DataFrame:
    """Spread a model input over tasks, by its values and in their order.

    There are as many tasks as the session has shuffle partitions, or more if each would
    get over ``ROWS_EACH`` rows, so that a task's memory does not grow with the input.

    Iterative fits pass over their input many times, and some draw samples by
    partition and row. Dealt out this way, the same rows give the same model
    whatever their files' layout and the number of cores.
    """
    values = [name for name, kind in df.dtypes if kind != "vector"]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(partitions, math.ceil(df.count() / ROWS_EACH))
    return df.repartition(partitions, *values).sortWithinPartitions(*values)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features", invalid: str = "skip") -> DataFrame:
    """Pack numeric columns into a vector (rows with nulls are skipped or raise)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=invalid).transform(df)


def positive_probability(col: str = "probability") -> Column:
    """Chance of class 1; 0 where the training rows held class 0 only."""
    return F.coalesce(F.get(vector_to_array(col), F.lit(1)), F.lit(0.0))


def vector_columns(col: str | Column, names: Sequence[str]) -> list[Column]:
    """Spread a vector column into named scalar columns (built-in, no Python UDF)."""
    arr = vector_to_array(col) if isinstance(col, str) else vector_to_array(col)
    return [arr[i].alias(n) for i, n in enumerate(names)]


def sales_points(spark: SparkSession, root: str, nulls: str = "drop",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Sales as (venta_id, cantidad, precio_unitario, ingreso) model points, and the columns in ``keep``.

    ``nulls="drop"`` keeps rows with both measures; ``"zero"`` reads a missing
    quantity or price as 0 and keeps every row.
    """
    v = tables.load(spark, root, "ventas")
    if nulls == "zero":
        v = v.fillna({"cantidad": 0.0, "precio_unitario": 0.0})
    else:
        v = v.where(F.col("cantidad").isNotNull() & F.col("precio_unitario").isNotNull())
    return v.select("venta_id", *keep, "cantidad", "precio_unitario", revenue().alias("ingreso"))


def high_revenue_rows(spark: SparkSession, root: str, threshold: float = HIGH_REVENUE) -> DataFrame:
    """Every sale with missing measures read as 0 and a 0/1 high-revenue label."""
    p = sales_points(spark, root, nulls="zero")
    return p.withColumn("etiqueta", over_threshold_label("ingreso", threshold))


def category_index(df: DataFrame, col: str, out: str = "indice", invalid: str = "keep"):
    """Fit a frequency-ordered label index (most frequent 0, ties alphabetical).

    With ``invalid="keep"`` nulls and unseen labels get one extra index.
    """
    indexer = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                            handleInvalid=invalid)
    return indexer.fit(df)


def index_alphabetical(df: DataFrame, col: str, out: str = "codigo"):
    """Fit a label index in sorted (code-point) order of the labels."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="alphabetAsc",
                         handleInvalid="keep").fit(df)


def category_frequency_index(spark: SparkSession, root: str) -> DataFrame:
    """Frequency codes of sale categories, with an extra code for nulls."""
    v = tables.load(spark, root, "ventas")
    counts = v.groupBy("categoria").agg(F.count(F.lit(1)).alias("filas"))
    model = category_index(v, "categoria")
    return model.transform(counts).select("categoria", "indice", "filas")


CATEGORY_FREQUENCY_INDEX_SQL = """
WITH c AS (SELECT categoria, count(*) AS filas FROM ventas GROUP BY categoria),
r AS (SELECT categoria, filas,
             CAST(row_number() OVER (ORDER BY filas DESC, categoria ASC) - 1 AS DOUBLE) AS indice
      FROM c WHERE categoria IS NOT NULL)
SELECT categoria, indice, filas FROM r
UNION ALL
SELECT categoria, CAST((SELECT count(*) FROM r) AS DOUBLE), filas FROM c WHERE categoria IS NULL
"""


def standardized_sales_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of quantity, unit price and revenue (sample deviation; 0 when constant)."""
    p = sales_points(spark, root)
    cols = ["cantidad", "precio_unitario", "ingreso"]
    stats = p.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                  *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()

    def z(c: str) -> Column:
        sd = stats[f"s_{c}"]
        if not sd:
            return F.lit(0.0)
        return (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd)

    return p.select("venta_id", z("cantidad").alias("z_cantidad"), z("precio_unitario").alias("z_precio"),
                    z("ingreso").alias("z_ingreso"))


STANDARDIZED_SALES_FEATURES_SQL = """
WITH p AS (SELECT venta_id, cantidad AS q, precio_unitario AS pr, cantidad * precio_unitario AS i
           FROM ventas WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL),
s AS (SELECT avg(q) mq, stddev_samp(q) sq, avg(pr) mp, stddev_samp(pr) sp, avg(i) mi, stddev_samp(i) si FROM p)
SELECT venta_id,
       CASE WHEN coalesce(sq, 0) = 0 THEN 0.0 ELSE (q - mq) / sq END AS z_cantidad,
       CASE WHEN coalesce(sp, 0) = 0 THEN 0.0 ELSE (pr - mp) / sp END AS z_precio,
       CASE WHEN coalesce(si, 0) = 0 THEN 0.0 ELSE (i - mi) / si END AS z_ingreso
FROM p, s
"""


def polynomial_sales_features(spark: SparkSession, root: str) -> DataFrame:
    """Degree-two expansion (x, x², y, xy, y²) of quantity and unit price."""
    p = assemble(sales_points(spark, root), ["cantidad", "precio_unitario"], "xv", invalid="error")
    expanded = PolynomialExpansion(degree=2, inputCol="xv", outputCol="poly").transform(p)
    return expanded.select("venta_id", *vector_columns("poly", ["x", "x2", "y", "xy", "y2"]))


POLYNOMIAL_SALES_FEATURES_SQL = """
SELECT venta_id, cantidad AS x, cantidad * cantidad AS x2, precio_unitario AS y,
       cantidad * precio_unitario AS xy, precio_unitario * precio_unitario AS y2
FROM ventas WHERE cantidad IS NOT NULL AND precio_unitario IS NOT NULL
"""


def standardizer(cols: Sequence[str], out: str = "z") -> tuple[VectorAssembler, StandardScaler]:
    """Assembler and mean/sample-deviation scaler stages for a pipeline."""
    return (VectorAssembler(inputCols=list(cols), outputCol="_raw", handleInvalid="error"),
            StandardScaler(inputCol="_raw", outputCol=out, withMean=True, withStd=True))
