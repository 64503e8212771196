"""Stages of the corpus pipeline, and operators over blocks and unspaced text, on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import grades, leaks, toxicity

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def letters(rnd, n):
    return ["".join(rnd.choices("abcdefghij", k=5)) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], DOCUMENT)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good, poor, copied, leaking, null and empty documents, with their labels and a benchmark."""
    rnd, root = random.Random(31), tmp_path_factory.mktemp("corpus")
    texts = [" ".join(letters(rnd, 60)) for _ in range(120)]
    notice, item = " ".join(letters(rnd, 12)), " ".join(letters(rnd, 40))
    texts = [f"{t}\n{notice}" if i < 9 else t for i, t in enumerate(texts)]
    texts[20:23] = [texts[19], texts[19] + " more", texts[19]]
    texts[30] += " " + item
    texts += ["$$$ 123 " * 30 + str(i) for i in range(60)] + [None, ""]
    rows = documents(spark, texts).withColumn("taken_id", F.lit(5)).withColumn("key", F.lit(6))
    rows.unionAll(rows.where("doc_id = 40")).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(180)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root), notice


def test_every_stage_decides_as_it_should(spark, corpus):
    root, notice = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).persist()
        kept.append({r.doc_id for r in docs.collect()})
        assert docs.columns[:len(columns)] == columns
        if name == "line dedup":
            assert docs.where(F.contains("text", F.lit(notice))).count() == 0
    good = set(range(120))
    assert kept[0] - {180, 181} == kept[1] - {180, 181} == good
    assert kept[2] - {180, 181} == good - {20, 21, 22}
    assert kept[3] - {180, 181} == good - {20, 21, 22, 30}
    assert kept[4] <= kept[3] and docs.columns == [*columns, "copies"]
    assert {(r.taken_id, r.key) for r in docs.collect()} == {(5, 6)}
    taken = docs.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")) * F.col("copies"))).first()[0]
    assert taken == pytest.approx(1.5 * 60 * len(kept[3] & good), rel=0.03)


def test_stages_take_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus[0]).count() == 0


def test_blocks_of_items_find_what_one_block_finds(spark, monkeypatch):
    rnd = random.Random(32)
    items = [letters(rnd, 30) for _ in range(40)]
    texts = [" ".join(letters(rnd, 50) + items[i % 40] + letters(rnd, 50) + items[(7 * i) % 40][:25]) for i in range(60)]
    texts += [texts[3], None, "", " ".join(letters(rnd, 30_000) + items[5])]
    rows = documents(spark, texts).withColumn("row", F.lit(3))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    whole = leaks.with_leaks(rows, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(leaks, "BLOCK_WORDS", 60)
    assert leaks.with_leaks(rows, benchmark).orderBy("doc_id").collect() == whole
    # By definition: each document holds the items that were put into it.
    assert [{x.item_id for x in r.leaks} for r in whole] == [{i % 40, 7 * i % 40} for i in range(60)] + [{3, 21}, set(), set(), {5}]


def test_toxic_parts_are_learned_from_text_without_spaces(spark):
    rnd = random.Random(33)
    texts = ["".join(letters(rnd, 40)) for _ in range(300)]
    texts = [t[:97] + "vilest" + t[97:] if i % 3 == 0 else t for i, t in enumerate(texts)]  # a made-up insult
    rows = documents(spark, texts).withColumn("_scored", F.lit(4))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_toxic_words(rows, labels)
    assert {"vile", "vilest"[1:]} & {*model.parts}
    held = toxicity.score_toxicity(rows, model).where("doc_id >= 200").collect()
    assert all((r.toxicity >= 0.7) == (r.doc_id % 3 == 0) and r["_scored"] == 4 for r in held)


def test_a_long_word_has_its_whole_shape():
    assert grades.word_bins(b"a1" * 40)[2] != grades.word_bins(b"a1" * 39 + b"a")[2]
