"""Near-copies among documents by MinHash, odd sketches and an exact check.

1. A document's set holds its distinct five-word shingles. Documents with equal
   sets are collapsed to the one with the smallest id.
2. MinHash samples give band keys. They are also folded into an odd sketch: each
   sample flips one bit of a small bitmap. Two sketches' XOR has few ones only if
   the sets are very similar, which it tells more precisely at that end than
   comparing the samples themselves.
3. Documents that share a band key are compared by sketch, in blocks, and those
   that may be similar enough form families.
4. Within a family the full sets are compared, again in blocks. Each block
   reports only links that join something, so a family of n texts gives about n.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.groups import Forest, block_pairs, connected_components, map_groups
from ledgerline.llm.text import utf8
from ledgerline.session import stored
from ledgerline.tables import load

WORDS = 5
BANDS, ROWS = 24, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
SLACK = 0.15  # five deviations of the estimate at the usual thresholds
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 1_000_000

_random = np.random.default_rng(20240501)
_FACTORS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_PLACES = _random.integers(0, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_BAND_PLACES = _random.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash of each word, kept for at most ``max_words`` short words."""

    def __init__(self, max_words: int = 500_000):
        super().__init__()
        self.max_words = max_words

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(word) <= 40:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = value
        return value

    def shingles(self, text: bytes) -> np.ndarray:
        """Sorted hashes of the distinct five-word shingles; of the whole text if it has fewer words."""
        words = text.lower().split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        if not len(words):
            return hashes
        span = min(WORDS, len(words))
        total = np.zeros(len(words) - span + 1, np.uint64) + np.uint64(span)
        for i in range(span):
            total += hashes[i:len(words) - span + 1 + i] * _PLACES[i]
        return np.unique(_mix(total))


def sample_set(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys and odd sketch of a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(short), 4096):
        part = short[begin:begin + 4096]
        np.minimum(lowest, (_FACTORS[:, None] * part + _SHIFTS[:, None]).min(axis=1), out=lowest)
    numbered = _mix(lowest.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    keys = _mix((numbered.reshape(BANDS, ROWS) * _BAND_PLACES).sum(axis=1, dtype=np.uint64))
    flips = np.bincount((numbered % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return keys.view(np.int64), np.packbits(flips.astype(np.uint8)).tobytes()


def most_ones(similarity: float) -> float:
    """Ones expected in the XOR of two odd sketches at a similarity."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def _as_arrow(lists: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(lists).view(np.int64) if lists else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, lists)]).astype(np.int32), flat)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_a and set_b (together the set's fingerprint), band keys and sketch."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, prints, keys, sketches = [], [], [], []
            for text in batch.column(1):
                found = hashes.shingles(text.as_py())
                sizes.append(len(found))
                prints.append((found.sum(dtype=np.uint64), _mix(found + np.uint64(1)).sum(dtype=np.uint64)))
                band_keys, sketch = sample_set(found) if len(found) else (np.zeros(0, np.int64), b"")
                keys.append(band_keys)
                sketches.append(sketch)
            a, b = np.array(prints, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), _as_arrow(keys),
                 pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), utf8(F.col("text"))).mapInArrow(
        sketched, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")


def _links(ids: np.ndarray, pairs: Iterator[tuple[int, np.ndarray]]) -> pa.Table:
    """Of the pairs (i, similar js) those that join two trees, as a table of ids."""
    trees, found = Forest(len(ids)), []
    for i, similar in pairs:
        found += [(ids[i], ids[j]) for j in similar.tolist() if trees.join(i, j)]
    return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})


def _compare_sketches(similarity: float):
    limit = most_ones(similarity - SLACK)

    def compare(rows: pa.Table) -> pa.Table:
        ids, sizes = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy()
        bits = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)

        def pairs() -> Iterator[tuple[int, np.ndarray]]:
            for i in range(len(ids) - 1):
                ones = np.bitwise_count(bits[i] ^ bits[i + 1:]).sum(axis=1)
                near = (ones <= limit) & (np.minimum(sizes[i], sizes[i + 1:]) >= similarity * np.maximum(sizes[i], sizes[i + 1:]))
                yield i, np.flatnonzero(near) + i + 1

        return _links(ids, pairs())

    return compare


def _compare_sets(percent: int):
    def compare(rows: pa.Table) -> pa.Table | None:
        ids, sets = rows["doc_id"].to_numpy(), rows["shingles"].combine_chunks()
        if len(ids) < 2:
            return None
        sizes = np.diff(sets.offsets.to_numpy())
        kinds, members = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        begins = np.concatenate([[0], np.cumsum(sizes)])

        def pairs() -> Iterator[tuple[int, np.ndarray]]:
            marked = np.zeros(len(kinds), np.int32)
            for i in range(len(ids) - 1):
                own = members[begins[i]:begins[i + 1]]
                marked[own] = 1
                shared = np.add.reduceat(marked[members[begins[i + 1]:]], begins[i + 1:-1] - begins[i + 1])
                marked[own] = 0
                either = sizes[i] + sizes[i + 1:] - shared
                yield i, np.flatnonzero(100 * shared >= percent * either) + i + 1

        return _links(ids, pairs())

    return compare


def near_copies(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: n_shingles, and the smallest doc_id of its group (component_id).

    Two documents are linked when their sets share at least ``percent`` of their
    union; groups are what links connect. Words are lower-cased in A to Z. A text of
    fewer than five words is one shingle; null, empty and wordless texts have none
    and link with nothing, nor do rows without a doc_id. Rows that share a doc_id
    belong together. Only the columns doc_id and text are read.
    """
    sketches = stored(sketch_documents(documents), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    first = stored(filled.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min(F.struct("doc_id", "bands", "sketch")).alias("first")).select(
        "set_a", "set_b", "n_shingles", "first.*"), "distinct-sets")

    # Band keys that several sets share; of keys with the same members one is enough.
    banded = first.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
    shared = shared.where("n > 1").groupBy("n", "members").agg(F.min("band").alias("band"))
    met = banded.join(shared.select("band", "n"), "band").join(
        first.select("doc_id", "n_shingles", "sketch"), "doc_id")
    similar = map_groups(
        block_pairs(met, "band", "doc_id", F.ceil(F.col("n") / BLOCK_ROWS)).drop("second", "n"),
        ["band", "first_block", "second_block"], _compare_sketches(percent / 100), "a long, b long")
    families = connected_components(similar)

    sized = families.join(first.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = families.join(blocks, "component").withColumnRenamed("id", "doc_id")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    placed = block_pairs(texts.join(members, "doc_id"), "component", "doc_id", F.col("blocks"))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = _as_arrow([hashes.shingles(t.as_py()) for t in batch.column(4)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sets],
                                             ["component", "first_block", "second_block", "doc_id", "shingles"])

    sets = placed.select("component", "first_block", "second_block", "doc_id", "text").mapInArrow(
        with_sets, "component long, first_block int, second_block int, doc_id long, shingles array<long>")
    links = map_groups(sets, ["component", "first_block", "second_block"], _compare_sets(percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("id", "first_id")

    by_set = first.select("set_a", "set_b", "n_shingles", F.col("doc_id").alias("first_id")).join(
        groups, "first_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("group_id"))
    return sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(
        by_set, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document under a similarity of 85 percent, and whether it is the one to keep."""
    documents = load(spark, root, "documents").select("doc_id", "text")
    return near_copies(documents, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
