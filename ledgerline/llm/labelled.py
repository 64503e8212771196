"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    text: str = "text") -> DataFrame:
    """``text`` and ``label`` of up to ``max_rows`` labelled documents.

    The rows are those with the smallest hash of doc_id, so the sample is random
    but the same on every run. Rows without a doc_id or label are left out; of
    several labels for one document the smallest counts. The sample of labels is
    broadcast, which ``max_rows`` bounds.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy(
        "doc_id").agg(F.min(label).alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select("doc_id", F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
