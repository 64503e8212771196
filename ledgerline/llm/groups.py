"""Work on groups of rows whatever their size: blocks, streamed groups, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table | None],
               schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each key, streaming over sorted partitions.

    A task holds one group and one batch at a time, and small groups cost no more
    than their rows. Cut large groups into blocks first (``block_pairs``).
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.Table] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            columns = [table[k].to_numpy() for k in keys]
            changed = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            begins = [0, *changed.tolist(), table.num_rows]
            for begin, end in zip(begins, begins[1:]):
                key = tuple(c[begin] for c in columns)
                if held and key != last:
                    yield pa.concat_tables(held)
                    held = []
                held.append(table.slice(begin, end - begin))
                last = key
        if held:
            yield pa.concat_tables(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for group in groups(batches):
            out = function(group)
            if out is not None and out.num_rows:
                waiting.append(out.cast(arrow))
                rows += out.num_rows
            if rows >= 10_000:
                yield from pa.concat_tables(waiting).combine_chunks().to_batches()
                waiting, rows = [], 0
        if waiting:
            yield from pa.concat_tables(waiting).combine_chunks().to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def block_pairs(rows: DataFrame, group: str, row_id: str, blocks: Column) -> DataFrame:
    """Deal each group's rows to ``blocks`` blocks and repeat them for each pair of blocks.

    Adds first_block, second_block and ``second``, which tells the rows of the
    second block. Within each (group, first_block, second_block) two rows meet, and
    every two rows of a group meet at least once. A group of one block is not repeated.
    """
    dealt = rows.withColumn("_n", blocks.cast("int")).withColumn(
        "_b", F.pmod(F.xxhash64(row_id, group), F.col("_n")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda other: F.struct(
        F.least("_b", other).alias("first_block"), F.greatest("_b", other).alias("second_block"),
        (F.col("_b") > other).alias("second")))
    return dealt.withColumn("_pair", F.explode(pairs)).select(*rows.columns, "_pair.*")


class Forest:
    """Union-find over positions; ``join`` tells whether two trees became one."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        a, b = self.root(i), self.root(j)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest reachable id (``component``) of each linked ``id``.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest id next to it. Both are
    aggregates and joins over links, so a node with very many links is not
    gathered anywhere, and the number of rounds grows with the logarithm of the
    longest path. Ids that occur in no link are absent.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    pairs, seen = materialize(pairs), None
    while True:
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(
            F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        pairs = materialize(smaller)
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return pairs.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component")).unionAll(
                pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        seen = state
