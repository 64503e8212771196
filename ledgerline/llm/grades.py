"""Quality grades of documents by ordinal regression.

Raters give ordered grades. A cumulative-link model has one set of weights for
hashed text features, shared by all grades, and ordered thresholds between
grades: P(grade > k) = logistic(weights . features - threshold_k). From these
follow the expected grade and the chance of at least a wanted grade.

A document's features are shares of its words: the word itself, its ending, its
shape, and whether it repeats the word before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.labelled import labelled_sample
from ledgerline.llm.text import utf8, with_fields
from ledgerline.tables import load

BINS = 1 << 16
REPEATED, EMPTY = 0, 1  # bins of their own
_RUNS = ((re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"0"))


def word_bins(word: bytes) -> tuple[int, int, int]:
    """Hash bins of a word, of its last three bytes and of its shape."""
    shape = word
    for run, mark in _RUNS:
        shape = run.sub(mark, shape)
    return tuple(2 + crc32(kind + part) % (BINS - 2)
                 for kind, part in ((b"w", word.lower()), (b"e", word[-3:]), (b"s", shape)))


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bins and their shares of the text's words."""
    words = text.split()
    if not words:
        return np.array([EMPTY], "int32"), np.array([1.0], "float32")
    kinds, counts = np.unique(np.array(words, dtype=object), return_counts=True)
    bins = np.array([word_bins(w) for w in kinds], "int32")
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    totals = np.bincount(np.append(bins.ravel(), REPEATED), np.append(np.repeat(counts, 3), repeats))
    used = np.flatnonzero(totals)
    return used.astype("int32"), (totals[used] / len(words)).astype("float32")


@dataclass
class GradeModel:
    grades: np.ndarray  # in ascending order
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and each grade but the highest."""
        return _logistic(np.asarray(score)[:, None] - self.thresholds[None, :])

    def expected(self, score: np.ndarray) -> np.ndarray:
        return self.grades[0] + self.above(score) @ np.diff(self.grades)

    def at_least(self, score: np.ndarray, grade: float) -> np.ndarray:
        lower = int(np.searchsorted(self.grades, grade))
        if lower == 0:
            return np.ones(len(score))
        return self.above(score)[:, lower - 1] if lower < len(self.grades) else np.zeros(len(score))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray,
               steps: int = 100, rate: float = 0.3, penalty: float = 1e-5) -> GradeModel:
    """Maximum likelihood by Adam steps on all rows.

    The thresholds stay ordered because their distances are exponentials. With
    one grade only, that grade is always expected.
    """
    levels, rank = np.unique(np.asarray(grades, float), return_inverse=True)
    if len(levels) < 2:
        return GradeModel(levels if len(levels) else np.zeros(1), np.zeros(BINS), np.zeros(0))
    bins = np.concatenate([f[0] for f in features])
    shares = np.concatenate([f[1] for f in features]).astype(float)
    sizes = np.array([len(f[0]) for f in features])
    begins, row = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.repeat(np.arange(len(sizes)), sizes)
    below = np.cumsum(np.bincount(rank))[:-1] / len(rank)
    start = np.log(below / (1 - below))
    parameters = np.concatenate([np.zeros(BINS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, gaps = parameters[:BINS], np.exp(parameters[BINS + 1:])
        cuts = parameters[BINS] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.add.reduceat(shares * weights[bins], begins)
        # P(rank) = P(> rank - 1) - P(> rank), with the outer terms 1 and 0.
        above = np.hstack([np.ones((len(rank), 1)), _logistic(score[:, None] - cuts), np.zeros((len(rank), 1))])
        slope = above * (1 - above)
        rows = np.arange(len(rank))
        chance = np.maximum(above[rows, rank] - above[rows, rank + 1], 1e-12)
        upper, lower = slope[rows, rank] / chance, slope[rows, rank + 1] / chance
        by_cut = np.bincount(rank, upper, len(levels))[1:] - np.bincount(rank + 1, lower, len(levels) + 1)[1:-1]
        gradient = np.concatenate([
            np.bincount(bins, shares * (lower - upper)[row], BINS) / len(rank) + penalty * weights,
            [by_cut.sum() / len(rank)], np.cumsum(by_cut[::-1])[::-1][1:] * gaps / len(rank)])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        parameters -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return GradeModel(levels, parameters[:BINS], parameters[BINS] + np.concatenate(
        [[0], np.cumsum(np.exp(parameters[BINS + 1:]))]))


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                max_rows: int = 4000) -> GradeModel:
    """Fit the grades of up to ``max_rows`` labelled documents; only their features reach the driver."""

    @F.pandas_udf("struct<bins array<int>, shares array<float>>")
    def features(texts: pd.Series) -> pd.DataFrame:
        found = [text_features(t) for t in texts]
        return pd.DataFrame({"bins": [f[0] for f in found], "shares": [f[1] for f in found]})

    sample = labelled_sample(documents, labels, label, max_rows)
    rows = sample.select("label", features(utf8(F.col("text"))).alias("f")).select(
        F.col("label").cast("double"), "f.bins", "f.shares").toArrow()
    bins, shares = rows["bins"].to_pylist(), rows["shares"].to_pylist()
    return fit_grades([(np.array(b, "int32"), np.array(s)) for b, s in zip(bins, shares)],
                      rows["label"].to_numpy())


class _WordWeights(dict):
    """Sum of a word's weights, kept for at most ``max_words`` short words."""

    def __init__(self, weights: np.ndarray, max_words: int = 300_000):
        super().__init__()
        self.weights, self.max_words = weights.tolist(), max_words

    def __missing__(self, word: bytes) -> float:
        total = sum(self.weights[b] for b in word_bins(word))
        if len(word) <= 60:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = total
        return total


def grade_documents(documents: DataFrame, model: GradeModel, wanted: float | None = None,
                    text: str = "text") -> DataFrame:
    """Add expected_grade and wanted_chance: the chance of the grade ``wanted`` or a higher one.

    ``wanted`` defaults to the highest grade. Null and empty texts are graded by
    a feature of their own. Columns with the two names are replaced.
    """
    wanted = float(model.grades[-1]) if wanted is None else wanted

    @F.pandas_udf("struct<expected double, chance double>")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_word, special = _WordWeights(model.weights), model.weights[[REPEATED, EMPTY]]

        def score(text: bytes) -> float:
            if not (words := text.split()):
                return special[1]
            repeats = sum(map(bytes.__eq__, words, words[1:]))
            return (sum(map(of_word.__getitem__, words)) + special[0] * repeats) / len(words)

        for batch in batches:
            scores = np.array([score(t) for t in batch])
            yield pd.DataFrame({"expected": model.expected(scores), "chance": model.at_least(scores, wanted)})

    return with_fields(documents, graded(utf8(F.col(f"`{text}`"))), expected_grade="expected", wanted_chance="chance")


def document_grades(spark: SparkSession, root: str, least_chance: float = 0.5) -> DataFrame:
    """Expected grade of every document, the chance of the best grade, and whether to select it."""
    documents = load(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(documents, load(spark, root, "labels"))
    return grade_documents(documents, model).select(
        "doc_id", "expected_grade", "wanted_chance",
        (F.col("wanted_chance") >= least_chance).alias("selected"))
