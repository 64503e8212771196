"""Toxic passages by maximum-scoring segments.

Each word gets the log-odds of toxic against clean documents, smoothed by a
Dirichlet prior. A word takes its score from the most telling of its parts (the
word, and runs of four or five letters), so unseen forms of a known stem count too;
a part counts with its log-odds less two deviations, which favours well-attested ones. Ordinary words cost a little. One linear scan then finds all
maximal segments of positive total. By extreme-value theory about n exp(-lambda S)
segments of n clean words reach a total S by chance; a document's score is the chance
that clean text of its length holds nothing as strong as its strongest segment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import exp

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.labelled import labelled_sample
from ledgerline.llm.text import with_fields
from ledgerline.tables import load

LETTERS = re.compile(r"[^\W\d_]+").findall
PIECE = 60


@dataclass
class ToxicWords:
    parts: dict[str, float]  # log-odds less two deviations
    word_cost: float
    decay: float = 1.0  # lambda

    def of_word(self, word: str) -> float:
        """Score of the most telling part of a word, or the cost of an ordinary word."""
        marked = f"^{word}$"
        runs = (marked[i:i + n] for n in (4, 5) for i in range(len(marked) - n + 1))
        return max((self.parts[p] for p in chain([marked], runs) if p in self.parts), default=-self.word_cost)


def _word_parts(word: Column) -> Column:
    """The marked word and its runs of four and five characters, each once."""
    marked = F.concat(F.lit("^"), word, F.lit("$"))

    def runs(n: int) -> Column:
        last = F.length(marked) - n + 1
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                             lambda i: F.substring(marked, i, F.lit(n)))).otherwise(F.array())

    return F.array_distinct(F.concat(F.array(marked), runs(4), runs(5)))


def _pieces(word: Column) -> Column:
    """The word, or pieces of ``PIECE`` letters that overlap enough to hold all of its runs of five."""
    step = PIECE - 4
    return F.when(F.length(word) <= PIECE, F.array(word)).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(word) - 4, F.lit(1)), F.lit(step)), lambda i: F.substring(word, i, F.lit(PIECE))))


def fit_toxic_words(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                    max_rows: int = 20_000, prior: float = 1.0, least_z: float = 4.8,
                    least_score: float = 2.0, word_cost: float = 0.5) -> ToxicWords:
    """Learn toxic word parts from up to ``max_rows`` labelled documents.

    A part counts once a word and document, and of equal texts one counts. Text without
    spaces is learned from in pieces. ``prior``
    is the Dirichlet prior's count for each part. Parts whose log-odds lie ``least_z``
    deviations above 0, and that score ``least_score`` or more, reach the driver; the
    sample bounds their number. Without toxic or clean rows none do,
    and every document scores 0.
    """
    sample = labelled_sample(documents, labels, label, max_rows).groupBy("text").agg(
        F.max("label").alias("label"))
    words = sample.select(
        (F.col("label") > 0).alias("toxic"),
        F.explode(F.array_distinct(F.flatten(F.transform(
            F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1), _pieces)))).alias("word")).groupBy("word").agg(
        F.sum(F.col("toxic").cast("double")).alias("toxic"),
        F.sum((~F.col("toxic")).cast("double")).alias("clean"))
    counts = words.select(F.explode(_word_parts(F.col("word"))).alias("part"), "toxic", "clean").groupBy(
        "part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = words.agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    odds = (F.log((F.col("toxic") + prior) / F.col("all_toxic"))
            - F.log((F.col("clean") + prior) / F.col("all_clean")))
    deviation = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    found = counts.where("toxic >= 3").join(F.broadcast(totals)).where(
        "all_toxic > 0 and all_clean > 0").withColumn("odds", odds).withColumn(
        "deviation", deviation).withColumn("score", F.col("odds") - 2 * F.col("deviation")).where(
        (F.col("odds") >= least_z * F.col("deviation")) & (F.col("score") >= least_score)).select(
        "part", "score").toArrow()
    model = ToxicWords(dict(zip(found["part"].to_pylist(), found["score"].to_pylist())), word_cost)

    @F.pandas_udf("double")
    def scored(batch: pd.Series) -> pd.Series:
        return batch.map(model.of_word).round(1)

    clean = {r.score: r.n for r in words.where("clean > 0").groupBy(scored("word").alias("score")).agg(
        F.sum("clean").alias("n")).where("score > 0").collect()}
    everything = totals.first().all_clean or 0
    model.decay = extreme_value_decay(clean, everything, word_cost, 
                                        max(model.parts.values(), default=1.0))
    return model


def extreme_value_decay(positive: dict[float, float], words: float, word_cost: float, highest: float) -> float:
    """The positive root of E[exp(lambda * score)] = 1 over the words of clean documents.

    ``positive`` counts clean words by their positive score. One more word with the
    ``highest`` score is assumed, so that the root exists where none was seen.
    """
    counts = {**positive, highest: positive.get(highest, 0) + 1}
    total = max(words, sum(counts.values())) + 1
    ordinary = (total - sum(counts.values())) / total

    def excess(rate: float) -> float:
        return ordinary * exp(-rate * word_cost) + sum(n / total * exp(min(rate * s, 700)) for s, n in counts.items()) - 1

    low, high = 0.0, 50.0
    if excess(1e-6) >= 0:
        return 1e-6  # clean text drifts upwards: nothing stands out
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def toxic_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, end, total), in linear time.

    Each segment that a new positive score opens is joined with the nearest
    earlier one that begins lower and ends lower, as long as there is one.
    """
    found: list[list[float]] = []  # first, end, total before, total after
    total = 0.0
    for i, score in enumerate(scores):
        if score > 0:
            new = [i, i + 1, total, total + score]
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][2] >= new[2]:
                    j -= 1
                if j < 0 or found[j][3] >= new[3]:
                    break
                new = [found[j][0], new[1], found[j][2], new[3]]
                del found[j:]
            found.append(new)
        total += score
    return [(int(a), int(b), after - before) for a, b, before, after in found]


class _WordScores(dict):
    def __init__(self, model: ToxicWords, max_words: int = 300_000):
        super().__init__()
        self.model, self.max_words = model, max_words

    def __missing__(self, word: str) -> float:
        score = self.model.of_word(word)
        if len(self) >= self.max_words:
            self.clear()
        if len(word) <= 60:
            self[word] = score
        return score


def score_toxicity(documents: DataFrame, model: ToxicWords, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` (first word, end word, score).

    A passage's score is the chance that clean text of the document's length holds
    none as strong; passages of 0.5 or more are listed. The document's score is that of
    its strongest passage.
    Null, empty and wordless texts score 0. Columns with the two names are replaced.
    """

    @F.pandas_udf("struct<score double, passages array<struct<first int, end int, score double>>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_word = _WordScores(model)

        def judge(text: str | None) -> tuple[float, list]:
            scores = list(map(of_word.__getitem__, LETTERS((text or "").lower())))
            segments = toxic_segments(scores) if scores and max(scores) > 0 else []
            if not segments:
                return 0.0, []

            def unlikely(total: float) -> float:
                return exp(-min(len(scores) * exp(-min(model.decay * total, 700)), 700))

            chances = [(a, b, unlikely(total)) for a, b, total in segments]
            return max(c for _, _, c in chances), [c for c in chances if c[2] >= 0.5]

        for batch in batches:
            judged = [judge(t) for t in batch]
            yield pd.DataFrame({"score": [j[0] for j in judged], "passages": [
                [dict(first=a, end=b, score=s) for a, b, s in j[1]] for j in judged]})

    return with_fields(documents, scored(F.col(f"`{text}`")), toxicity="score", toxic_passages="passages")


def document_toxicity(spark: SparkSession, root: str, toxic_from: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from the two thirds that are not held out.

    Held out are documents whose CRC-32 of the id, as text, leaves 1 when divided by 3.
    """
    documents = load(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_toxic_words(documents, load(spark, root, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxic_from).cast("int").alias("predicted"))
