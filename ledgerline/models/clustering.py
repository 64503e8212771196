"""Clustering helpers: cluster centres and per-cluster profiles as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def centroids(spark: SparkSession, model: KMeansModel, names: Sequence[str]) -> DataFrame:
    """One row per cluster centre: ``cluster`` and one column per feature."""
    rows = [(i, *[float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, ", ".join(["cluster int", *[f"`{n}` double" for n in names]]))


def cluster_profile(assigned: DataFrame, cluster: str, cols: Sequence[str]) -> DataFrame:
    """Row count and mean of each original feature per cluster."""
    return assigned.groupBy(cluster).agg(F.count(F.lit(1)).alias("filas"),
                                         *[F.avg(c).alias(f"media_{c}") for c in cols])
