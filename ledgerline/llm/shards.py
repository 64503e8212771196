"""Shards of near equal size that each hold a contiguous range of rows.

Rows are put in the order of a key, so that rows to be kept together are
neighbours, and dealt to partitions by range. A row's place is the sum of the sizes
before it: the totals of the earlier partitions and the running sum within its own.
The range from 0 to the total is cut at equal distances, and the shard of a row is
the one in which its middle lies. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.windows import ordered_running
from ledgerline.tables import load


def assign_shards(rows: DataFrame, size: Column, together: Column, shards: int, shift: float = 0.05) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to all rows.

    ``size`` is a row's size, null for none. Rows with an equal ``together`` lie side by
    side. Where a cut falls among them, they stay in one shard if in all they are no
    larger than the largest row or ``shift`` of a shard; larger groups are cut, so that
    shards stay near equal even if one group holds most rows. The same rows give the
    same shards on every run; equal rows are interchangeable. There may be more shards than
    rows; some are empty then. Columns named shard and slot are replaced.
    """
    keyed = rows.select(F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(together).alias("together"), F.xxhash64(F.struct("*")).alias("tie"))
    placed = ordered_running(keyed, [], ["together", "tie"], ["size"], position="place").withColumnRenamed("size_acum", "end")
    total, largest = placed.agg(F.max("end"), F.max("size")).first()
    target = max(total or 0, 1) / shards

    def shard_at(middle: Column) -> Column:
        return F.least(F.floor(middle / target), F.lit(shards - 1)).cast("int")

    dealt = placed.withColumn("shard", shard_at(F.col("end") - F.col("size") / 2))
    # Every group that is cut holds one of the cuts, so there are fewer than shards.
    begin, end = F.min(F.col("end") - F.col("size")), F.max("end")
    cut = dealt.groupBy("together").agg(F.min("shard").alias("first"), F.max("shard").alias("last"),
                                        (end - begin).alias("width"), shard_at((begin + end) / 2).alias("whole"))
    kept = cut.where((F.col("first") < F.col("last")) & (F.col("width") <= max(largest or 0, shift * target)))
    dealt = dealt.join(F.broadcast(kept.select("together", "whole")), "together", "left").withColumn(
        "shard", F.coalesce("whole", "shard"))
    starts = dealt.groupBy("shard").agg(F.min("place").alias("start"))
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    return dealt.join(F.broadcast(starts), "shard").select(
        *[F.col("row").getField(c).alias(c) for c in names], "shard", (F.col("place") - F.col("start")).alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, by the bytes of its text and eight more; equal texts lie together."""
    text = F.coalesce("text", F.lit(""))
    sizes = load(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"))
    return assign_shards(sizes, F.col("size"), F.col("text_key"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))
