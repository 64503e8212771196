"""Near-duplicate embeddings by NN-descent.

1. Random hyperplanes deal the vectors of a label into cells; each vector's list of
   neighbours starts with the nearest ones in its cells.
2. Neighbours of neighbours are compared, and better ones enter the lists.
3. Neighbours above the threshold form families. A list full of such neighbours is
   saturated: there may be more. Its vector searches again, among the saturated ones and
   outside of its family, so that its family and a new list together are its enlarged
   list. This goes on until no list is saturated.
4. Vectors of many families are compared with all others. While too few of their links
   lie within the families, the search is repeated with new hyperplanes.
5. Within a family all links are counted, in blocks of which only counts leave.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.groups import block_pairs, connected_components, map_groups
from ledgerline.session import stored
from ledgerline.tables import load

log = logging.getLogger(__name__)

NEIGHBOURS, TREES, CELL, BLOCK = 10, 4, 256, 1024
EDGE = "a long, b long, similarity double"


def unit_rows(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors, all of one length, in double precision and scaled to length 1."""
    lists = column.combine_chunks()
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_size(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and unit vectors of the rows of each vector length."""
    sizes = np.diff(rows["embedding"].combine_chunks().offsets.to_numpy())
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, unit_rows(rows["embedding"].take(pa.array(at)))


def _edges(a: np.ndarray, b: np.ndarray, similarity: np.ndarray) -> pa.Table:
    return pa.table({"a": a, "b": b, "similarity": similarity})


def _nearest(rows: pa.Table, most: int) -> pa.Table | None:
    """Each row's nearest ``most`` others of one group outside its family, where they beat its list so far."""
    ids, families = rows["id"].to_numpy(), rows["family"].to_numpy()
    if len(ids) < 2:
        return None
    units = unit_rows(rows["embedding"])
    similar = units @ units.T
    similar[families[:, None] == families[None, :]] = -2
    most = min(most, len(ids) - 1)
    best = np.argpartition(-similar, most - 1, axis=1)[:, :most]
    a, values = np.repeat(np.arange(len(ids)), most), np.take_along_axis(similar, best, 1).ravel()
    worst = rows["worst"].to_numpy()
    better = values > worst[a]
    return _edges(ids[a][better], ids[best.ravel()][better], values[better])


def _cells(vectors: DataFrame, seed: int) -> DataFrame:
    """Each vector once per tree, with a cell of about ``CELL`` vectors of its kind."""
    counts = vectors.groupBy("kind").agg(F.count("*").alias("n"))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            cells = np.zeros((TREES, len(rows)), np.int64)
            bits = np.ceil(np.log2(np.maximum(rows["n"].to_numpy() / CELL, 1))).astype(int)
            for at, units in _by_size(rows):
                planes = np.random.default_rng(seed).normal(size=(TREES, 40, units.shape[1]))
                for tree in range(TREES):
                    signs = (units @ planes[tree].T > 0) & (np.arange(40) < bits[at, None])
                    cells[tree, at] = signs @ (1 << np.arange(40)) * TREES + tree
            for tree in range(TREES):
                yield from rows.drop_columns("n").append_column("cell", pa.array(cells[tree])).to_batches()

    cells = vectors.join(counts, "kind").select("id", "kind", "family", "embedding", "n").mapInArrow(
        dealt, "id long, kind long, family long, embedding array<float>, cell long")
    # A crowded cell is dealt into parts; the descent brings them together.
    crowded = cells.groupBy("kind", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    return cells.join(crowded, ["kind", "cell"]).withColumn("part", F.pmod(F.xxhash64("id", "cell"), "parts"))


def _best_lists(edges: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` best neighbours of each vector."""
    best = edges.groupBy("a").agg(F.slice(F.sort_array(
        F.collect_set(F.struct("similarity", "b")), asc=False), 1, NEIGHBOURS).alias("list"))
    return best.select("a", F.explode("list").alias("e")).select("a", "e.b", "e.similarity")


def _descend(vectors: DataFrame, lists: DataFrame) -> DataFrame:
    """Compare the neighbours of each vector with each other, and keep what is nearer."""
    worst = lists.groupBy("a").agg(F.when(F.count("*") >= NEIGHBOURS, F.min("similarity")).otherwise(-1.0).alias("worst"))
    known = vectors.join(worst.withColumnRenamed("a", "id"), "id", "left").select(
        "id", "family", "embedding", F.coalesce("worst", F.lit(-1.0)).alias("worst"))
    # A vector that many others list meets them in parts.
    listed = lists.select(F.col("a").alias("centre"), F.col("b").alias("id")).unionAll(
        lists.select(F.col("b").alias("centre"), F.col("a").alias("id"))).distinct()
    popular = listed.groupBy("centre").agg(F.ceil(F.count("*") / (4 * NEIGHBOURS)).alias("parts"))
    around = listed.join(popular, "centre").withColumn("part", F.pmod(F.xxhash64("id", "centre"), "parts"))
    found = map_groups(around.select("centre", "part", "id").join(known, "id"), ["centre", "part"],
                       lambda rows: _nearest(rows, 3), EDGE)
    return stored(_best_lists(lists.unionAll(found)), "neighbours")


def _search(vectors: DataFrame, seed: int) -> DataFrame:
    """Lists of the nearest neighbours that each vector has outside its family."""
    cells = _cells(vectors, seed).withColumn("worst", F.lit(-1.0))
    lists = stored(_best_lists(map_groups(cells, ["kind", "cell", "part"], lambda group: _nearest(group, NEIGHBOURS), EDGE)),
                   "neighbours")
    return _descend(vectors, lists)


def _joined(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` with the families that ``links`` connect made one."""
    family = placed.select("id", "family")
    met = links.join(family.toDF("a", "first"), "a").join(family.toDF("b", "second"), "b")
    groups = connected_components(met, "first", "second").withColumnRenamed("id", "family")
    return stored(placed.join(groups, "family", "left").withColumn(
        "family", F.coalesce("component", "family")).drop("component"), "families")


def _find_families(placed: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Search from all vectors, then from those with a saturated list until there is none."""
    searching = placed
    while True:
        links = _search(searching, seed).where(F.col("similarity") >= threshold)
        saturated = links.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n")).where(
            F.col("n") >= NEIGHBOURS).select("id")
        placed = _joined(placed, links)
        searching = stored(placed.join(saturated, "id", "left_semi"), "saturated")
        if searching.select("family").distinct().limit(2).count() < 2:
            return placed
        seed += 1000


def _count_links(threshold: float):
    def count(rows: pa.Table) -> pa.Table:
        ids, copies, second = (rows[c].to_numpy() for c in ("id", "copies", "second"))
        units = unit_rows(rows["embedding"])
        same_block = rows["first_block"][0].as_py() == rows["second_block"][0].as_py()
        near = units @ units.T >= threshold
        if not same_block:
            near &= second[:, None] != second[None, :]
        np.fill_diagonal(near, False)
        return pa.table({"id": ids, "n": near @ copies})

    return count


def _recall(placed: DataFrame, threshold: float, queries: int) -> float:
    """Mean share of a vector's links that lie within its family.

    One vector of a family is asked, so large families weigh no more than small ones,
    and half of the ``queries`` go to vectors without a known link.
    """
    drawn = placed.groupBy("family").agg(F.count("*").alias("n"), F.min_by(
        F.struct("id", "kind", "embedding"), F.xxhash64("id", F.lit("audit"))).alias("v"))
    order = F.xxhash64("family")
    asked = drawn.where("n > 1").orderBy(order).limit(queries // 2).unionAll(
        drawn.where("n = 1").orderBy(order).limit(queries // 2)).select("family", "v.*").toArrow()
    if not asked.num_rows:
        return 1.0
    ids, kinds, families = (asked[c].to_numpy() for c in ("id", "kind", "family"))
    of_size = {units.shape[1]: (at, units) for at, units in _by_size(asked)}

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, found = np.zeros((2, len(ids)), np.int64)
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for at, units in _by_size(rows):
                if units.shape[1] in of_size:
                    asking, theirs = of_size[units.shape[1]]
                    linked = theirs @ units.T >= threshold
                    linked &= (kinds[asking, None] == rows["kind"].to_numpy()[at]) & (ids[asking, None] != rows["id"].to_numpy()[at])
                    links[asking] += linked.sum(axis=1)
                    found[asking] += (linked & (families[asking, None] == rows["family"].to_numpy()[at])).sum(axis=1)
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_pydict({"asked": some, "links": links[some], "found": found[some]})

    shares = placed.select("id", "kind", "family", "embedding").mapInArrow(compared, "asked long, links long, found long").groupBy(
        "asked").agg((F.sum("found") / F.sum("links")).alias("share"))
    return shares.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def near_vectors(embeddings: DataFrame, threshold: float = 0.93, least_recall: float = 0.99,
                 queries: int = 500, most_rounds: int = 8) -> DataFrame:
    """vec_id, n_links and component_id of every vector.

    Two vectors are linked when their labels are equal and not null, they have the same
    length and their cosine is ``threshold`` or more. Vectors that are null, empty, zero, or
    hold a null or non-finite component link with nothing, nor do rows without an id.
    Equal vectors are compared once and counted as often as they occur. ``component_id``
    is the smallest vec_id that links reach. If the audit still misses ``least_recall`` after
    ``most_rounds`` searches, an error is raised rather than an incomplete result returned.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    valid = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                       & F.exists("embedding", lambda x: x != 0))
    placed = stored(valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).select(
        "*", F.xxhash64("label", F.size("embedding")).alias("kind"), F.col("id").alias("family")), "vectors")
    for done in range(1, most_rounds + 1):
        placed = _find_families(placed, threshold, seed=10 + done)
        recall = _recall(placed, threshold, queries)
        log.info("search %d: recall %.4f", done, recall)
        if recall >= least_recall:
            break
    else:
        raise RuntimeError(f"after {most_rounds} searches the neighbour lists reach a recall of {recall:.4f} only")

    blocks = placed.groupBy("family").agg(F.count("*").alias("n")).where("n > 1")
    members = placed.join(blocks, "family").select("family", "id", "embedding", "copies", "n")
    counted = map_groups(block_pairs(members, "family", "id", F.ceil(F.col("n") / BLOCK)).drop("n"),
                         ["family", "first_block", "second_block"], _count_links(threshold), "id long, n long")
    others = counted.groupBy("id").agg(F.sum("n").alias("others"))
    links = placed.join(others, "id", "left").select(
        "label", "embedding", "family", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"))
    found = valid.join(links, ["label", "embedding"]).select("vec_id", F.col("n").alias("n_links"), "family")
    found = found.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("family").alias("family"))
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("family", "vec_id").alias("component_id"))


def embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding under a cosine of 0.93, and whether it is the one to keep."""
    return near_vectors(load(spark, root, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
