"""Random forests grown from counts, so that many of them cost one pass over the rows.

A tree may split a feature only between ``RANGES`` ranges of about equally many rows, as
Spark's own trees do. Rows in the same ranges with the same label are then alike to every
tree, and it is enough to know how many there are. Drawing n rows with replacement takes
such a row a Poisson number of times, so a count is drawn as a whole, once for each tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.models.features import positive_probability
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.session import materialize

#: Ranges a feature is cut into; also the most that Spark's trees tell apart by default.
RANGES = 32


def _edges(rows: DataFrame, features: Sequence[str]) -> list[list[float]]:
    """Where the ranges of each feature begin: at each value if there are few, else at quantiles."""
    shares = [i / RANGES for i in range(1, RANGES)]
    few = {f: [r[0] for r in rows.select(F.col(f).cast("double")).distinct().limit(RANGES + 1).collect()] for f in features}
    many = [f for f in features if len(few[f]) > RANGES]
    quantiles = exact_quantiles(rows, many, shares) if many else {}
    return [[-np.inf, *sorted({quantiles[f][p] for p in shares} if f in many else few[f]), np.inf] for f in features]


def range_counts(rows: DataFrame, features: Sequence[str], label: str, fold: str) -> DataFrame:
    """How many rows (``filas``) of each fold and label lie in each combination of feature ranges.

    The features become the numbers of their ranges. However many rows there are, the result has
    at most 2 x ``RANGES`` ^ features rows a fold, so this is for few features.
    """
    numbers = [f"_{f}" for f in features]
    placed = Bucketizer(splitsArray=_edges(rows, features), inputCols=list(features), outputCols=numbers).transform(rows)
    return placed.groupBy(fold, label, *[F.col(n).alias(f) for n, f in zip(numbers, features)]).agg(F.count("*").alias("filas"))


def with_draws(counts: DataFrame, trees: int, seed: int) -> DataFrame:
    """``counts`` with how often each tree's sample holds the rows of a count (``sorteos``)."""
    keys = [c for c in counts.columns if c != "filas"]

    @F.pandas_udf("array<double>")
    def draws(key: pd.Series, rows: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng([seed, k & (2 ** 64 - 1)]).poisson(n, trees).astype(float)
                          for k, n in zip(key.tolist(), rows.tolist())])

    return counts.withColumn("sorteos", draws(F.xxhash64(*keys), "filas"))


def grow(counts: DataFrame, label: str, trees: int, depth: int, parallelism: int = 8,
         deeper: Sequence[DecisionTreeClassificationModel] = ()) -> list[DecisionTreeClassificationModel]:
    """The trees of a forest on counts with draws and a ``features`` vector; any split may use any feature.

    ``deeper`` may hold trees grown on the same draws with a larger depth limit. Those that stay within
    ``depth`` all the same are taken as they are, since the lower limit would not change them.
    """
    def tree(number: int) -> DecisionTreeClassificationModel:
        if number < len(deeper) and deeper[number].depth <= depth:
            return deeper[number]
        sample = counts.withColumn("peso", F.col("sorteos")[number]).where("peso > 0")
        return DecisionTreeClassifier(labelCol=label, featuresCol="features", weightCol="peso", maxDepth=depth,
                                      maxBins=RANGES + 1).fit(sample)

    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(tree, range(trees)))


def roc_areas(forest: Sequence[DecisionTreeClassificationModel], sizes: Sequence[int], counts: DataFrame,
              label: str) -> list[float]:
    """Area under the ROC curve, over all rows counted, of the forests of the first n trees for each n in ``sizes``."""
    votes = [f"_p{i}" for i in range(len(forest))]
    stages = [tree.copy().setProbabilityCol(vote).setRawPredictionCol("").setPredictionCol("") for tree, vote in zip(forest, votes)]
    scored = materialize(PipelineModel(stages).transform(counts).select(
        label, F.col("filas").cast("double").alias("filas"), F.array(*[positive_probability(vote) for vote in votes]).alias("votos")))

    def area(n: int) -> float:
        mean = F.aggregate(F.slice("votos", 1, n), F.lit(0.0), lambda total, vote: total + vote) / n
        return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="probabilidad", weightCol="filas").evaluate(
            scored.withColumn("probabilidad", mean))

    return [area(n) for n in sizes]
