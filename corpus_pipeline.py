"""From raw documents to a training mix: five stages, each over all that the one before kept.

Every stage takes (spark, docs, sf_dir), where ``docs`` has the columns of the
``documents`` table and ``sf_dir`` holds the other tables, and returns a
DataFrame. ``run`` writes each result to the shared folder and reads it again, so
a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.grades import fit_quality, grade_documents
from ledgerline.llm.leaks import with_leaks
from ledgerline.llm.lines import drop_recurring_lines
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_copies import near_copies
from ledgerline.llm.text import same_columns
from ledgerline.session import stored
from ledgerline.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that more likely than not deserve the quality grade 1.

    Null and empty texts are graded like others of their kind; equal texts get the same
    grade. If no labelled document has grade 1, none stays.
    """
    model = fit_quality(docs, load(spark, sf_dir, "labels"))
    return same_columns(grade_documents(docs, model, wanted=1.0).where("wanted_chance >= 0.5"), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that recur across documents; no document goes, and null and empty texts stay as they are."""
    return same_columns(drop_recurring_lines(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies.

    Rows without a doc_id are in no group and stay; of rows equal in doc_id and text
    one stays.
    """
    copies = near_copies(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text, also an edited one; null and empty texts stay."""
    return same_columns(with_leaks(docs, load(spark, sf_dir, "benchmark")).where(F.size("leaks") == 0), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight; ``copies`` tells how often each is to be read.

    Rows count as different documents if their id or text differs. Null and empty texts
    have no words to take, so they go. A column named copies is replaced.
    """
    key = F.xxhash64("doc_id", "text")
    copies = mix_sources(docs.select(key.alias("doc_id"), "source", "text"), [5, 2, 1], share=1.5, most=2.0).where(
        "copies > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    kept = [c for c in docs.columns if c != "copies"]
    return docs.select(F.struct("*").alias("document"), key.alias("key")).join(copies, "key").select(
        *[F.col("document").getField(c).alias(c) for c in kept], "copies")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-copy dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
