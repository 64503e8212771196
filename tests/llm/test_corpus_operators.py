"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import grades, leaks, lines, mixing, near_copies, toxicity, vectors

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, extra=True):
    sources = sources or ["s"] * len(texts)
    rows = spark.createDataFrame([(i if i != 3 else None, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))],
                                 DOCUMENT)
    # Names that the operators use themselves.
    return rows.selectExpr("*", "1 as leaks", "2 as component_id", "3 as n", "4 as label") if extra else rows


def words(rnd, n):
    return [f"w{rnd.randrange(4000)}" for _ in range(n)]


def letters(rnd, n):
    return ["".join(rnd.choices("abcdefghij", k=5)) for _ in range(n)]


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_copies_equal_brute_force(spark):
    rnd = random.Random(5)
    base = words(rnd, 150)
    texts = [None, "", " \t", "one two", "One  TWO", "one two three", " ".join(words(rnd, 30_000))]
    for _ in range(60):  # near-copies of one text, of which some only link through others
        copy = list(base)
        for _ in range(rnd.randrange(6)):
            copy[rnd.randrange(len(copy))] = "new"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rnd, 40)) for _ in range(40)] + [texts[10]] * 5
    rows = documents(spark, texts)
    sets = {i: shingles(t) for i, t in enumerate(texts) if i != 3}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and group[a] != group[b]:
                    shared = len(sets[a] & sets[b])
                    if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                        low, high = sorted((group[a], group[b]))
                        group = {i: low if g == high else g for i, g in group.items()}
                        changed = True
    got = near_copies.near_copies(rows, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert len(got) == len(texts) and [r.component_id for r in got if r.doc_id is None] == [None]
    assert near_copies.near_copies(rows.limit(0)).count() == 0


def test_linked_vectors_equal_brute_force(spark):
    rnd = np.random.default_rng(3)
    centre = rnd.normal(size=16)
    rows = [(i, rnd.normal(size=16).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, (centre + 0.15 * rnd.normal(size=16)).tolist(), 0) for i in range(80)]
    rows += [(300, rows[250][1], 0), (301, rows[250][1], 0), (302, rows[250][1], None), (303, None, 0), (304, [], 0),
             (305, [0.0] * 16, 0), (306, [None] + [1.0] * 15, 0), (307, [float("nan")] * 16, 0), (308, [1.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [r for r in rows if r[0] < 302]
    units = np.array([r[1] for r in good], "float32").astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = (units @ units.T >= 0.93) & np.equal.outer([r[2] for r in good], [r[2] for r in good])
    np.fill_diagonal(linked, False)
    reach = np.arange(len(good))
    for _ in good:
        reach = np.array([min(reach[i], *reach[linked[i]]) if linked[i].any() else reach[i] for i in range(len(good))])
    want = {r[0]: (int(linked[i].sum()), good[reach[i]][0]) for i, r in enumerate(good)}
    assert got == want | {i: (0, i) for i in range(302, 309)}


def test_groups_larger_than_a_list_are_linked_across(spark):
    rnd = np.random.default_rng(7)
    one, two = np.linalg.qr(rnd.normal(size=(24, 2)))[0].T
    centres = [one, 0.945 * one + np.sqrt(1 - 0.945 ** 2) * two]
    rows = [(i, (centres[i % 2] + 0.002 * rnd.normal(size=24)).tolist(), 1) for i in range(30)]
    rows += [(100 + i, rnd.normal(size=24).tolist(), 1) for i in range(300)]
    rows += [(500, [1.0, 2.0], 1), (501, [2.0, 4.0], 1), (502, [1.0, 2.0], 2)]  # another length
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as family", "2 as id")).collect()}
    assert [got[i] for i in range(30)] == [(29, 0)] * 30
    assert [got[i] for i in (500, 501, 502)] == [(1, 500), (1, 500), (0, 502)]
    assert all(got[i] == (0, i) for i in range(100, 400))
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_leaks_are_found_where_edited(spark):
    rnd = random.Random(2)
    item = words(rnd, 60)
    edited = [w for i, w in enumerate(item) if i % 15] + ["more"]
    edited[20] = edited[40] = "changed"
    around = [words(rnd, 300) for _ in range(6)]
    texts = [" ".join(around[0] + item + around[1]), " ".join(around[2] + edited + around[3]), " ".join(around[4]),
             " ".join(item).upper(), None, "", " ".join(item[:20] + around[5])]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (None, "no id " * 9)],
                                      "item_id long, text string")
    got = [r.leaks for r in leaks.with_leaks(documents(spark, texts).orderBy("n_chars", F.length("text")), benchmark).orderBy(
        F.coalesce("doc_id", F.lit(3))).collect()]
    assert [[x.item_id for x in r] for r in got] == [[7], [7], [], [7], [], [], []]
    assert got[0][0].score == 1 and (got[0][0].first_word, got[0][0].end_word) == (300, 360)
    assert 0.7 < got[1][0].score < 1
    assert leaks.with_leaks(documents(spark, texts), benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_a_few_words_are_no_leak():
    rnd = random.Random(11)
    item, short = ([w.encode() for w in letters(rnd, n)] for n in (205, 5))
    passages = leaks.Passages()
    passages.add(1, b" ".join(item))
    passages.add(2, b" ".join(short))
    passages.choose_seeds({}, 10 ** 6)
    other = [w.encode() for w in letters(rnd, 50)]
    assert leaks.find_leaks(other + item[-3:] + other + short[:3] + other, passages, 0.6) == []
    assert [x["item_id"] for x in leaks.find_leaks(other + item[60:] + other + short, passages, 0.6)] == [1, 2]


def test_recurring_lines_go_and_copies_stay(spark):
    rnd = random.Random(4)
    own = [" ".join(words(rnd, 40)) for _ in range(12)]
    texts = [f"Visited {i * 37} times since {i} May\n{own[i]}\nAll rights reserved here" for i in range(5)]
    copy = f"{own[5]}\n{own[6]}"
    texts += [copy, copy, copy, None, "", "\n\n", f"{own[7]}\n{own[7]}"]
    rows = documents(spark, texts)
    got = lines.drop_recurring_lines(rows).orderBy(F.coalesce("doc_id", F.lit(3))).collect()
    assert [r.text for r in got] == own[:5] + texts[5:]
    assert [r.dropped_lines for r in got] == [2] * 5 + [0] * 7 and got[0].n_chars == len(own[0])
    assert lines.drop_recurring_lines(rows.limit(0)).count() == 0


def test_edited_copies_reach_deduplication_whole(spark):
    rnd = random.Random(12)
    notice = " ".join(letters(rnd, 12))
    texts = []
    for _ in range(3):  # copies with one more word in some long lines of each
        text = [letters(rnd, 60) for _ in range(8)]
        for i in range(4):
            copy = [list(line) for line in text]
            for line in (i, i + 4):
                copy[line].insert(30, "added")
            texts.append("\n".join(map(" ".join, copy)))
    own = [" ".join(letters(rnd, 30)) for _ in range(4)]
    rows = documents(spark, texts + [f"{o}\n{notice}" for o in own], extra=False).withColumn("doc_id", F.xxhash64("text"))
    cut = lines.drop_recurring_lines(rows)
    assert {r.text for r in cut.collect()} == {*texts, *own}
    assert near_copies.near_copies(cut).select("component_id").distinct().count() == 3 + len(own)


def test_short_texts_lose_a_long_shared_passage(spark):
    rnd = random.Random(13)
    passage, own = " ".join(letters(rnd, 60)), [" ".join(letters(rnd, 10)) for _ in range(4)]
    got = lines.drop_recurring_lines(documents(spark, [f"{o}\n{passage}" for o in own]))
    assert {(r.text, r.dropped_lines) for r in got.collect()} == {(o, 1) for o in own}


def test_a_leaf_holds_several_templates(spark):
    rnd = random.Random(14)
    forms = [["See", "also", "the", *letters(rnd, 17)] for _ in range(4)]
    own, texts = [" ".join(letters(rnd, 40)) for _ in range(16)], []
    for i, text in enumerate(own):  # every line has two words of its own
        line = list(forms[i % 4])
        line[5 + i // 4], line[12] = f"a{i}", f"b{i}"
        texts.append(f"{text}\n{' '.join(line)}")
    texts.append(alone := own[0][::-1] + "\nSee also the " + " ".join(letters(rnd, 17)))
    assert {r.text for r in lines.drop_recurring_lines(documents(spark, texts)).collect()} == {*own, alone}


def test_mix_meets_its_targets_on_every_run(spark):
    rnd = random.Random(6)
    texts = ["word " * rnd.randrange(60) for _ in range(900)] + [None, ""]
    sources = [rnd.choice(["a", "a", "a", "b", "é", None]) for _ in texts]
    rows = documents(spark, texts, sources)
    mixed = mixing.mix_sources(rows, [5, 2, 1], share=1.5, most=2.0).collect()
    again = mixing.mix_sources(rows.repartition(5), [5, 2, 1], share=1.5, most=2.0).collect()
    assert sorted(mixed, key=str) == sorted(again, key=str) and len(mixed) == len(texts)
    total = 0
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        total += own[0].target
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 60
    assert total == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert mixing.mix_sources(rows.limit(0), [1]).count() == 0


def test_flight_keeps_words_and_documents():
    rnd = random.Random(1)
    sizes, chances = [rnd.randrange(1, 500) for _ in range(3000)], [rnd.random() for _ in range(3000)]
    moved = mixing.flight(chances, sizes, rnd)
    assert sum(0 < c < 1 for c in moved) <= 2
    assert sum(moved) == pytest.approx(sum(chances))
    assert sum(c * s for c, s in zip(moved, sizes)) == pytest.approx(sum(c * s for c, s in zip(chances, sizes)))


def test_ordered_grades_are_learned(spark):
    rnd = random.Random(8)
    texts, marks = [], []
    for _ in range(400):  # the grade follows the share of good words
        grade = rnd.randrange(3)
        texts.append(" ".join(rnd.choice(["fine", "clear"]) if rnd.random() < 0.1 + 0.4 * grade else rnd.choice(["junk", "$$$"])
                              for _ in range(60)))
        marks.append(grade)
    model = grades.fit_grades([grades.text_features(t.encode()) for t in texts[:300]], np.array(marks[:300]))
    assert (np.diff(model.thresholds) > 0).all()
    got = grades.grade_documents(documents(spark, [*texts[300:], None, ""]), model, wanted=1).toPandas()
    assert np.mean(np.round(got.expected_grade[:100]) == marks[300:]) > 0.9
    assert np.mean((got.wanted_chance[:100] >= 0.5) == (np.array(marks[300:]) >= 1)) > 0.9 and len(got) == 102
    alone = grades.fit_grades([grades.text_features(b"a")], np.array([2]))
    assert alone.expected(np.zeros(1)) == [2] and alone.at_least(np.zeros(1), 2) == [1]


def test_toxic_passages_are_scored(spark):
    rnd = random.Random(9)
    texts = [words(rnd, 80) for _ in range(600)]
    texts = [[w.replace("w", "mot").translate(str.maketrans("0123456789", "abcdefghij")) for w in t] for t in texts]
    for t in texts[::5]:
        t[10] = t[12] = rnd.choice(["vileone", "vileones"])  # made-up insults
    rows = documents(spark, [*map(" ".join, texts), None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxic_words(rows, labels)
    got = toxicity.score_toxicity(rows, model).toPandas()
    held = got[got.doc_id >= 400]
    assert ((held.toxicity >= 0.7) == ((held.doc_id % 5 == 0) & (held.doc_id < 600))).all()
    assert [(p["first"], p["end"]) for p in held[held.doc_id == 400].toxic_passages.iloc[0]] == [(10, 13)]
    nothing = toxicity.fit_toxic_words(rows, labels.limit(0))
    assert toxicity.score_toxicity(rows, nothing).agg(F.max("toxicity")).first()[0] == 0


def test_long_runs_of_letters_are_scored_whole():
    model = toxicity.ToxicWords({"vile": 3.0}, word_cost=0.5)  # a made-up insult
    assert toxicity._WordScores(model)["a" * 2000 + "vile"] == 3


def test_segments_equal_their_definition():
    rnd = random.Random(3)
    for _ in range(200):
        scores = [rnd.choice([-1.0, -0.5, 0.75, 2.0]) for _ in range(rnd.randrange(12))]

        def best(begin, end):  # take the best stretch, then search on both sides of it
            spans = [(sum(scores[i:j]), i - j, i, j) for i in range(begin, end) for j in range(i + 1, end + 1)]
            top = max(spans, default=(0, 0, 0, 0), key=lambda s: (s[0], s[1]))
            return [] if top[0] <= 0 else [*best(begin, top[2]), round(top[0], 6), *best(top[3], end)]

        assert sorted(round(s, 6) for _, _, s in toxicity.toxic_segments(scores)) == sorted(best(0, len(scores)))
