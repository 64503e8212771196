"""Linear models fitted with MLlib, plus exact moment-based line fits.

MLlib's ``LinearRegression`` aggregates the sufficient statistics (or the
gradient) over the executors and solves on the driver, so only a d x d system
ever leaves the cluster.

Penalties follow the objective ``(1/2n) * sum((y - b - w.x)^2) + penalty(w)``
on unscaled features. MLlib scales the label by its sample deviation sd(y)
while fitting, which makes its L2 strength act as ``regParam / sd(y)`` on
that objective (its L1 strength acts unchanged); ``ridge_fit`` converts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def assembled(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Feature vector column."""
    return VectorAssembler(inputCols=list(features), outputCol="features",
                           handleInvalid="skip").transform(df)


def least_squares(df: DataFrame, features: Sequence[str], label: str) -> LinearRegressionModel:
    """Ordinary least squares with an intercept (normal equations, exact)."""
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                          regParam=0.0, standardization=False)
    return lr.fit(assembled(df, features))


def ridge_fit(df: DataFrame, features: Sequence[str], label: str, penalty: float,
              max_iter: int = 100) -> LinearRegressionModel:
    """L2-penalised least squares with strength ``penalty`` on unscaled coefficients.

    Solved exactly from the normal equations (one pass for the d x d statistics).
    """
    sd = df.agg(F.stddev_samp(label)).first()[0] or 1.0
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=penalty * sd,
                          elasticNetParam=0.0, standardization=False, maxIter=max_iter,
                          solver="normal")
    return lr.fit(assembled(df, features))


def lasso_fit(df: DataFrame, features: Sequence[str], label: str, penalty: float,
              max_iter: int = 200) -> LinearRegressionModel:
    """L1-penalised least squares with strength ``penalty`` on unscaled coefficients."""
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=penalty,
                          elasticNetParam=1.0, standardization=False, maxIter=max_iter, tol=1e-10)
    return lr.fit(assembled(df, features))


def polynomial_pipeline(features: Sequence[str], label: str, degree: int = 2) -> Pipeline:
    """Assemble, expand to ``degree`` and fit least squares, as one pipeline."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_x", handleInvalid="skip"),
        PolynomialExpansion(degree=degree, inputCol="_x", outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                         standardization=False)])


def coefficient_table(spark: SparkSession, model: LinearRegressionModel, names: Sequence[str],
                      r2: float | None = None, with_r2: bool = True) -> DataFrame:
    """(termino, coeficiente[, r2]) rows: the intercept first, then each feature."""
    rows = [("intercepto", float(model.intercept))]
    rows += [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())]
    if with_r2:
        return spark.createDataFrame([(t, c, r2) for t, c in rows], "termino string, coeficiente double, r2 double")
    return spark.createDataFrame(rows, "termino string, coeficiente double")


def r2_score(predictions: DataFrame, label: str, prediction: str = "prediction") -> float:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="r2").evaluate(predictions)


def mae_score(predictions: DataFrame, label: str, prediction: str = "prediction") -> float:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="mae").evaluate(predictions)


def residuals(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Actual, predicted (rounded to 2) and absolute error (rounded to 2) per row."""
    p = F.round(prediction, 2)
    return predictions.withColumns({"valor_real": F.round(label, 2), "prediccion": p,
                                    "error_abs": F.round(F.abs(p - F.col(label)), 2)})
