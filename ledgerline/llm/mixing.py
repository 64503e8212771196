"""Mixing sources to target weights by balanced sampling.

Each source has a target in words, and each of its documents the same expected
number of copies: target over size. The whole part is taken as it is. For the
fraction, the cube method moves the documents' probabilities through the null
space of two constraints, the words and the documents taken, until nearly all are
0 or 1. It does so within blocks of a source; the few that each block leaves
undecided meet in larger blocks, until two at most are left for a source.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.groups import map_groups
from ledgerline.llm.text import word_count
from ledgerline.session import stored
from ledgerline.tables import load

BLOCK = 4096
SURE = 1e-9


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """source, source_size, n_documents and target, from documents' source and size.

    Sources in code point order (null last) take the ``weights`` in turn and share
    ``share`` of all words. No target exceeds ``most`` times its source; the excess
    goes to the others by weight. The table has one row per source, which one task
    orders.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double"))
    # With the sources that reach their limit first fixed there, the others take their weight times a
    # common level. The right level is the highest that any such choice gives.
    limit = most * F.col("source_size")
    first = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    wanted = share * F.sum("source_size").over(everything)
    fixed = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighted.withColumn("level", (wanted - fixed) / open_weight)
    return level.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", "n_documents",
        F.least(limit, F.col("weight") * F.col("level")).cast("double").alias("target"))


def flight(chances: list[float], sizes: list[int], draw: random.Random) -> list[float]:
    """Move three undecided documents at a time until two at most are left undecided."""
    chances, held = list(chances), []
    for new in range(len(chances)):
        if SURE < chances[new] < 1 - SURE:
            held.append(new)
        if len(held) < 3:
            continue
        a, b, c = (sizes[i] for i in held)
        move = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min((1 - chances[i] if m > 0 else chances[i]) / abs(m) for i, m in zip(held, move) if m)
        down = min((chances[i] if m > 0 else 1 - chances[i]) / abs(m) for i, m in zip(held, move) if m)
        step = up if draw.random() * (up + down) < down else -down
        for i, m in zip(held, move):
            chances[i] += step * m
            if not SURE < chances[i] < 1 - SURE:
                chances[i] = float(round(chances[i]))
        held = [i for i in held if SURE < chances[i] < 1 - SURE]
    return chances


def landing(chances: list[float], sizes: list[int]) -> list[float]:
    """Decide the last few documents so that the words taken stay closest to the expected ones."""
    left = [i for i, c in enumerate(chances) if SURE < c < 1 - SURE]
    wanted = sum(chances[i] * sizes[i] for i in left)
    best = min(range(1 << len(left)), key=lambda bits: abs(
        wanted - sum(sizes[i] for k, i in enumerate(left) if bits >> k & 1)), default=0)
    return [float(best >> left.index(i) & 1) if i in left else float(round(c)) for i, c in enumerate(chances)]


def _balanced(last: bool, columns: list[str]):
    def balance(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("order", "ascending"), ("size", "ascending"), ("chance", "ascending")])
        sizes = rows["size"].to_pylist()
        draw = random.Random(int(np.bitwise_xor.reduce(rows["order"].to_numpy())) + len(sizes))
        moved = flight(rows["chance"].to_pylist(), sizes, draw)
        if last:
            moved = landing(moved, sizes)
        return rows.set_column(columns.index("chance"), "chance", pa.array(moved, pa.float64())).select(columns)

    return balance


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.0, most: float = 2.0) -> DataFrame:
    """doc_id, source, size, source_size, target and copies of every document.

    ``copies`` is how often the mix takes the document: the expected number, rounded
    up or down. Each source's words come within about one document of its target.
    Null and empty texts have size 0 and are taken 0 times. Repeated rows are
    drawn one by one. The same rows give the same mix on every run.
    """
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    expected = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source).withColumn(
        "expected", expected).select(
        "doc_id", "source", "size", "source_size", "target", "n_documents",
        F.floor("expected").alias("whole"), (F.col("expected") - F.floor("expected")).alias("chance"),
        F.xxhash64("source").alias("part"), F.xxhash64("doc_id", "size").alias("order"))
    # Each round leaves two documents of a block at most, so the largest source tells the rounds.
    blocks, done = (targets.agg(F.max("n_documents")).first()[0] or 0) // BLOCK + 1, None
    reduction, last = 1, False
    while not last:
        last = blocks == 1
        count = F.ceil(F.col("n_documents") / (BLOCK * reduction)) if not last else F.lit(1)
        dealt = rows.withColumn("block", F.pmod("order", count.cast("long")))
        columns = dealt.columns
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
        moved = stored(map_groups(dealt, ["part", "block"], _balanced(last, columns), schema).drop("block"), "mix")
        open_rows = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided = moved.where(~open_rows)
        done = decided if done is None else done.unionByName(decided)
        rows, reduction, blocks = moved.where(open_rows), reduction * BLOCK // 2, blocks * 2 // BLOCK + 1
    return done.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to 150 percent of their words, sources weighing 5, 2, 1 in turn."""
    mixed = mix_sources(load(spark, root, "documents"), [5, 2, 1], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
