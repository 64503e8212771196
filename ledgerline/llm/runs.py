"""Periodic runs in texts: a few words repeated over and over, as generators produce them.

A run of period q is a diagonal: its words equal the words q places earlier. To
find the diagonals without comparing all occurrences of a word, stretches of 1, 2,
4, ... words are looked up at their latest earlier occurrence. Within a run, and
for stretches from q to 2q words, this lies exactly q places back. So places that
follow each other with the same lag are one diagonal, and it ends where the lag
changes. Only stretches that occur again go on to the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import utf8
from ledgerline.tables import load

SHORTEST, REPEATS = 6, 4
BLOCK_WORDS = 200_000


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs in a sequence of word numbers, by start and period.

    A run has its smallest period, at least ``REPEATS`` periods and ``SHORTEST``
    words, and no neighbouring word extends it. Time is n log² n at most.
    """
    found, span = [], 1
    places, codes = np.arange(len(words)), words.astype(np.int64)
    while len(places):
        order = np.argsort(codes, kind="stable")
        at = places[order]
        again = codes[order][1:] == codes[order][:-1]
        lags = np.zeros(len(order), np.int64)
        lags[order[1:][again]] = np.diff(at)[again]

        near = np.flatnonzero((lags > span // 2) & (lags <= span))
        if len(near):
            new = np.flatnonzero((np.diff(places[near]) != 1) | (np.diff(lags[near]) != 0)) + 1
            first, last = near[np.append(0, new)], near[np.append(new, len(near)) - 1]
            period = lags[first]
            length = places[last] - places[first] + period + span
            enough = length >= np.maximum(SHORTEST, REPEATS * period)
            found.append(np.stack([places[first] - period, length, period], axis=1)[enough])

        # Of the stretches that occur more than once, two adjacent ones make one of twice the length.
        recurs = np.append(False, again) | np.append(again, False)
        numbers = np.full(len(words) + span, -1)
        numbers[at[recurs]] = np.cumsum(np.append(True, ~again))[recurs]
        places = np.flatnonzero((numbers[:len(words)] >= 0) & (numbers[span:] >= 0))
        codes = numbers[places] * (len(words) + 1) + numbers[places + span]
        span *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs and collapsed text of each text; all of them are searched as one sequence."""
    words = [t.split() for t in texts]
    numbers: dict[bytes, int] = {}
    sequence: list[int] = []
    begins = []
    for i, own in enumerate(words):
        begins.append(len(sequence))
        sequence += [numbers.setdefault(w, len(numbers)) for w in own]
        sequence.append(-1 - i)  # a word of its own, so no run crosses texts
    runs = periodic_runs(np.array(sequence, np.int64))
    bounds = np.searchsorted(runs[:, 0], [*begins, len(sequence)])
    for own, begin, low, high in zip(words, begins, bounds, bounds[1:]):
        found = [(start - begin, length, period) for start, length, period in runs[low:high].tolist()]
        if found:
            dropped = np.zeros(len(own) + 1, np.int64)
            for start, length, period in found:
                dropped[start + period] += 1
                dropped[start + length] -= 1
            own = [w for w, cover in zip(own, np.cumsum(dropped).tolist()) if not cover]
        yield found, b" ".join(own).decode("utf-8", "replace")


def _searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # A word takes two bytes at least, so blocks have a bounded number of words; a longer text is one block.
        blocks = np.cumsum(batch.map(len).to_numpy()) // (2 * BLOCK_WORDS)
        results = [r for _, block in batch.groupby(blocks) for r in _collapsed(block.tolist())]
        yield pd.DataFrame({"runs": [[dict(start=a, length=n, period=q) for a, n, q in r[0]] for r in results],
                            "text": [r[1] for r in results]})


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Add ``runs`` (start and length in words, period) and ``collapsed`` to all documents.

    ``collapsed`` is the text's words with one space between them, without those that a
    run only repeats: of each run the first period stays. Null, empty and wordless texts
    have no runs and collapse to an empty text. Columns with the two names are replaced.
    """
    searched = F.pandas_udf(_searched, "runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
    names = [c for c in documents.columns if c not in ("runs", "collapsed")]
    return documents.select(F.struct("*").alias("document"), searched(utf8(F.col("text"))).alias("found")).select(
        *[F.col("document").getField(c).alias(c) for c in names],
        F.col("found.runs").alias("runs"), F.col("found.text").alias("collapsed"))


def run_digest(documents: DataFrame) -> DataFrame:
    """Number of runs per document, the run with most repetitions, and digests of all runs and the collapsed text."""
    ratio = lambda run: run.length / run.period
    found = collapse_runs(documents.select("doc_id", "text")).withColumn("top", F.aggregate(
        "runs", F.get("runs", F.lit(0)), lambda top, run: F.when(ratio(run) > ratio(top), run).otherwise(top)))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.*",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
