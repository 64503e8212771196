"""Benchmark texts that leaked into training documents, also where they were edited.

Test items are cut into passages of at most ``PASSAGE`` words. Three-word seeds
that ordinary text hardly holds by chance lead from a document to a passage; the
stretch around them is then aligned with the passage by Smith-Waterman over
words. The score is the alignment's share of a perfect one, so a few changed,
added or missing words lower it a little.

The items are taken in blocks of bounded size, each of which goes once over all
documents. What a block finds is stored before the next one starts, so a task holds
one block at a time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import utf8, word_count
from ledgerline.session import stored
from ledgerline.tables import load

SEED, SHORTEST, PASSAGE = 3, 5, 200
BLOCK_WORDS = 500_000
MATCH, MISMATCH, GAP = 2, -1, -1
LEAK = "array<struct<item_id: bigint, score: double, first_word: int, end_word: int>>"


@dataclass
class Passages:
    """Passages of one block of items, and their seeds by rarest word."""

    items: list[int] = field(default_factory=list)
    words: list[list[bytes]] = field(default_factory=list)
    seeds: dict[bytes, list[tuple[int, tuple[bytes, ...], int, int]]] = field(default_factory=dict)

    def add(self, item: int, text: bytes) -> None:
        words = text.lower().split()
        for begin in range(0, len(words), PASSAGE):
            begin = max(0, min(begin, len(words) - PASSAGE))
            if len(part := words[begin:begin + PASSAGE]) >= SHORTEST:
                self.items.append(item)
                self.words.append(part)

    def choose_seeds(self, counts: dict[bytes, int], total: int, chance: float = 1e-8) -> None:
        """Take the seeds that words drawn at random form less often than ``chance``.

        The rarest quarter of a passage's seeds is always taken, so none is without.
        """
        rarity = {w: log((counts.get(w, 0) + 1) / (total + 1)) for words in self.words for w in words}
        found = defaultdict(dict)
        for number, words in enumerate(self.words):
            seeds = [(sum(rarity[w] for w in words[i:i + SEED]), i) for i in range(len(words) - SEED + 1)]
            seeds.sort()
            for place, (seed_chance, i) in enumerate(seeds):
                if seed_chance <= log(chance) or place <= len(seeds) // 4:
                    seed = tuple(words[i:i + SEED])
                    offset = min(range(SEED), key=lambda k: (rarity[seed[k]], k))
                    found[seed[offset]][offset, seed, number, i] = None
        self.seeds = {word: list(seeds) for word, seeds in found.items()}


def align(passage: list[bytes], text: list[bytes]) -> tuple[float, int, int]:
    """Score (0 to 1), begin and end in ``text`` of the best local alignment."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(passage))}
    there = np.array([numbers.get(w, -1) for w in text])
    steps = -GAP * np.arange(len(text) + 1)
    before, begins = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    best = (0.0, 0, 0)
    for word in passage:
        score = np.zeros(len(text) + 1)
        diagonal = before[:-1] + np.where(there == numbers[word], MATCH, MISMATCH)
        above = before[1:] + GAP
        score[1:] = np.maximum(np.maximum(diagonal, above), 0)
        origin = np.arange(len(text) + 1)
        origin[1:] = np.where(score[1:] <= 0, origin[1:], np.where(diagonal >= above, begins[:-1], begins[1:]))
        # A gap in the passage carries a score to the right at a cost per word.
        carried = np.maximum.accumulate(score + steps)
        source = np.maximum.accumulate(np.where(score + steps >= carried, np.arange(len(text) + 1), 0))
        score, origin = carried - steps, origin[source]
        end = int(score.argmax())
        if score[end] > best[0]:
            best = (float(score[end]), int(origin[end]), end)
        before, begins = score, origin
    return best[0] / (MATCH * len(passage)), best[1], best[2]


def find_leaks(words: list[bytes], passages: Passages, least: float) -> list[dict]:
    """The best alignment of each passage in each stretch of the document that its seeds point to."""
    starts = defaultdict(set)
    for at, word in enumerate(words):
        if word in passages.seeds:
            for offset, seed, number, i in passages.seeds[word]:
                begin = at - offset
                if begin >= 0 and tuple(words[begin:begin + SEED]) == seed:
                    starts[number].add(begin - i)
    found = {}
    for number, expected in starts.items():
        passage, stretches = passages.words[number], []
        slack = SHORTEST + len(passage) // 4
        for start in sorted(expected):
            if stretches and start <= stretches[-1][1] + slack:
                stretches[-1][1] = start
            else:
                stretches.append([start, start])
        for low, high in stretches:
            low, high = max(0, low - slack), min(len(words), high + len(passage) + slack)
            score, begin, end = align(passage, words[low:high])
            leak = (score, low + begin, low + end)
            if score >= least and score * len(passage) >= SHORTEST and leak > found.get(item := passages.items[number], (0,)):
                found[item] = leak
    return [dict(item_id=i, score=s, first_word=a, end_word=b) for i, (s, a, b) in sorted(found.items())]


def _word_counts(documents: DataFrame, wanted: set[bytes]) -> tuple[dict[bytes, int], int]:
    """How often the ``wanted`` words, and words at all, occur in all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                words = text.as_py().lower().split()
                total += len(words)
                counts.update(filter(wanted.__contains__, words))
        counts[b""] = total
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())],
                                         ["word", "n"])

    rows = documents.select(utf8(F.col("text"))).mapInArrow(counted, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")).toArrow()
    counts = dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist()))
    return counts, counts.pop(b"", 0)


def item_blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """The items in blocks of about ``BLOCK_WORDS`` words, one at a time on the driver."""
    items = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("long"), utf8(F.col("text")).alias("text"), word_count(F.col("text")).alias("n"))
    blocks = (items.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS + 1
    for block in range(blocks):
        passages = Passages()
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            passages.add(row.item_id, bytes(row.text))
        if passages.items:
            yield passages


def _leaks_of(shared: Broadcast, least: float):
    @F.pandas_udf(LEAK)
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([find_leaks(t.lower().split(), shared.value, least) for t in batch], dtype=object)

    return leaks


def with_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """Add ``leaks``: the test items found in each document, with score and place in words.

    An item counts if some passage of it aligns to ``least`` or more of a perfect
    copy, and to no less than five words in a row are worth; its best place is given. Null and empty texts have no leaks. Items without
    an id, or with fewer than five words, are never found. A column named leaks is
    replaced, and all rows and other columns stay.
    """
    texts, found = documents.select("text"), []
    for passages in item_blocks(benchmark):
        passages.choose_seeds(*_word_counts(documents, {w for words in passages.words for w in words}))
        shared = documents.sparkSession.sparkContext.broadcast(passages)
        hits = texts.select("text", _leaks_of(shared, least)(utf8(F.col("text"))).alias("leaks")).where(F.size("leaks") > 0)
        found.append(stored(hits.select(F.xxhash64("text").alias("key"), "leaks"), "leaks"))
        shared.unpersist()
    kept = [c for c in documents.columns if c != "leaks"]
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key"))
    none = F.array().cast(LEAK)
    if not found:
        joined = rows.withColumn("leaks", none)
    else:
        # Equal texts have equal leaks; items are in one block each.
        of_text = reduce(DataFrame.unionAll, [block.dropDuplicates(["key"]) for block in found]).groupBy("key").agg(
            F.sort_array(F.flatten(F.collect_list("leaks"))).alias("leaks"))
        joined = rows.join(of_text, "key", "left").withColumn("leaks", F.coalesce("leaks", none))
    return joined.select(*[F.col("row").getField(c).alias(c) for c in kept], "leaks")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of document and test item of which the document holds a copy."""
    documents = load(spark, root, "documents").select("doc_id", "text")
    return with_leaks(documents, load(spark, root, "benchmark")).select(
        "doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
