"""Exact interventional Shapley values for any fitted pipeline, computed on Spark.

For a row x, feature i's value is the weighted average, over coalitions S of
the other features, of v(S + i) - v(S), where v(S) is the model's score with
x's values on S and a background row's values elsewhere, averaged over the
background (Lundberg and Lee, 2017, interventional form).

v(S) depends on the row only through its values on S, so it is computed once
per distinct projection of the rows on S: the projections are de-duplicated
(a grouped aggregate), expanded in place with the background rows (``explode``
of a literal array), scored in bulk and averaged, then joined back to the rows
(broadcast up to ``SENT_WHOLE`` of them, else by a shuffle, so that the driver never holds many). A low-cardinality feature thus costs a few thousand
model evaluations however many rows are explained.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

#: Coalition values of up to so many projections are sent whole to every task.
SENT_WHOLE = 10_000


def shapley_values(rows: DataFrame, row_id: str, features: Sequence[str], background: list[tuple],
                   score: Callable[[DataFrame], DataFrame], score_col: str = "_f") -> DataFrame:
    """Shapley value of every feature for every row, and the base value.

    ``score`` maps a frame holding the feature columns to one with a numeric
    ``score_col`` column (the model's output). ``background`` is a small list
    of feature tuples. Returns (row_id, caracteristica, valor, base). The model is
    asked 2^features times the background rows for each distinct row.
    """
    d, m = len(features), len(background)
    if not m:
        raise ValueError("Shapley values need at least one background row")
    full = (1 << d) - 1
    inner = list(range(1, full))  # coalitions other than the empty and the full one

    spark = rows.sparkSession
    bg = spark.createDataFrame(background, ", ".join(f"{f} double" for f in features))
    base = score(bg).agg(F.avg(score_col)).first()[0]

    points = rows.select(F.col(row_id), *[F.col(f).cast("double") for f in features])
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = points
    background_rows = F.array(*[F.struct(*[F.lit(float(b[j])).alias(f"b{j}") for j in range(d)])
                                for b in background])
    for s in inner:
        members = [j for j in range(d) if s & (1 << j)]
        keys = [features[j] for j in members]
        # The projections are few rows but each expands m-fold before scoring:
        # spread them over all shuffle partitions rather than the few that a small
        # shuffle output is coalesced into.
        projections = points.select(*keys).distinct().repartition(spread)
        hybrid = projections.select(*keys, F.explode(background_rows).alias("_c")).select(
            *[F.col(f) if j in members else F.col(f"_c.b{j}").alias(f) for j, f in enumerate(features)])
        v_s = materialize(score(hybrid).groupBy(*keys).agg(F.avg(score_col).alias(f"v{s}"))
                          .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], f"v{s}"))
        cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
        v_s = v_s.hint("broadcast" if v_s.count() <= SENT_WHOLE else "merge")
        values = values.join(v_s, on=cond, how="left").drop(
            *[f"_k{i}" for i in range(len(keys))])
    values = score(values).withColumnRenamed(score_col, f"v{full}")

    def val(s: int) -> Column:
        return F.lit(base) if s == 0 else F.col(f"v{s}")

    phis = []
    for i in range(d):
        bit = 1 << i
        terms = []
        for s in range(full + 1):
            if s & bit:
                continue
            size = bin(s).count("1")
            w = math.factorial(size) * math.factorial(d - size - 1) / math.factorial(d)
            terms.append(F.lit(w) * (val(s | bit) - val(s)))
        phi = terms[0]
        for t in terms[1:]:
            phi = phi + t
        phis.append(F.struct(F.lit(features[i]).alias("caracteristica"), phi.alias("valor")))
    return values.select(row_id, F.explode(F.array(*phis)).alias("_p")).select(
        row_id, "_p.caracteristica", "_p.valor", F.lit(base).alias("base"))


def _leaves(node, ranges: dict[int, tuple[float, float]]) -> Iterator[tuple[float, dict[int, tuple[float, float]]]]:
    """Each leaf's prediction and the range (above, up to) that it asks of each feature on its path."""
    if node.getClass().getSimpleName() == "LeafNode":
        yield node.prediction(), ranges
        return
    split = node.split()
    if split.getClass().getSimpleName() != "ContinuousSplit":
        raise ValueError("explaining a model needs numeric features, not nominal ones")
    feature, threshold = split.featureIndex(), split.threshold()
    above, up_to = ranges.get(feature, (-math.inf, math.inf))
    yield from _leaves(node.leftChild(), ranges | {feature: (above, min(up_to, threshold))})
    yield from _leaves(node.rightChild(), ranges | {feature: (max(above, threshold), up_to)})


def _fits(points: np.ndarray, ranges: dict[int, tuple[float, float]]) -> np.ndarray:
    """Which of the ranges each point lies in, as the bits of one number."""
    found = np.zeros(len(points), dtype=int)
    for bit, (feature, (above, up_to)) in enumerate(ranges.items()):
        x = points[:, feature]
        # As in the tree, a NaN is not up to any threshold.
        inside = (np.isneginf(above) | ~(x <= above)) & (np.isposinf(up_to) | (x <= up_to))
        found |= inside.astype(int) << bit
    return found


def _leaf_shares(value: float, ranges: dict[int, tuple[float, float]], background: np.ndarray, d: int) -> np.ndarray:
    """Shapley values that a leaf gives to a row, by which of its ranges the row lies in.

    A mix of the row and a background row reaches the leaf if it takes from the row all features
    that only the row has in range, and none that only the background row has.
    """
    patterns, counts = np.unique(_fits(background, ranges), return_counts=True)
    every, shares = (1 << len(ranges)) - 1, np.zeros((1 << len(ranges), d))
    for mine in range(every + 1):
        for other, count in zip(patterns.tolist(), counts.tolist()):
            p, q = (mine & ~other).bit_count(), (other & ~mine).bit_count()
            if mine | other != every or p + q == 0:
                continue
            weight = value * count / len(background) / math.comb(p + q, p)
            for bit, feature in enumerate(ranges):
                if (mine ^ other) >> bit & 1:
                    shares[mine, feature] += weight / p if mine >> bit & 1 else -weight / q
    return shares


def tree_shapley_values(rows: DataFrame, row_id: str, features: Sequence[str], background: list[tuple],
                        model: GBTRegressionModel) -> DataFrame:
    """``shapley_values`` of a boosted regression, for any number of features.

    The prediction is a sum over leaves, and a leaf depends only on the few features on its
    path. So the work for a row grows with the leaves, not with the subsets of features.
    Rows are read in one pass without a shuffle. Features must not be null.
    """
    if not background:
        raise ValueError("Shapley values need at least one background row")
    points, d = np.array(background, dtype=float), len(features)
    leaves, base = [], 0.0
    for weight, tree in zip(model.treeWeights, model.trees):
        for value, ranges in _leaves(tree._call_java("rootNode"), {}):
            leaves.append((ranges, _leaf_shares(weight * value, ranges, points, d)))
            base += weight * value * float(np.mean(_fits(points, ranges) == (1 << len(ranges)) - 1))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[[f"f{i}" for i in range(d)]].to_numpy(dtype=float)
            values = sum((shares[_fits(x, ranges)] for ranges, shares in leaves), np.zeros(x.shape))
            yield pd.DataFrame({"id": batch["id"].repeat(d), "caracteristica": np.tile(np.array(features, dtype=object), len(x)),
                                "valor": values.ravel(), "base": base})

    asked = rows.select(F.col(row_id).alias("id"), *[F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)])
    kind = asked.schema["id"].dataType.simpleString()
    return asked.mapInPandas(explain, f"id {kind}, caracteristica string, valor double, base double").withColumnRenamed("id", row_id)
