"""Recurring lines against a plain version of their definition, on made-up texts."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.llm import lines, near_copies


def letters(rnd, n):
    return ["".join(rnd.choices("abcdefghij", k=5)) for _ in range(n)]


def plain_version(texts, min_documents=3, similarity=0.8):
    """The texts without recurring lines; equal texts count as one document."""
    def parts(line):
        tokens = re.sub(r"\b[0-9]+\b", "0", line.strip(" ")).split(" ")
        return [(len(tokens), *tokens[:3], i, *tokens[i:i + 3]) for i in range(len(tokens) - 2)]

    holders = defaultdict(set)
    for text in texts:
        for line in (text or "").split("\n"):
            for part in parts(line):
                holders[part].add(text)

    def recurs(line):
        found = parts(line)
        fixed = {i + k for i, part in enumerate(found) if len(holders[part]) >= min_documents for k in range(3)}
        return bool(found) and len(fixed) >= similarity * (len(found) + 2) - 1e-9

    return [None if t is None else "\n".join(x for x in t.split("\n") if not recurs(x)) for t in texts]


def test_lines_go_as_the_definition_says(spark):
    rnd = random.Random(21)
    forms = [letters(rnd, n) for n in (3, 4, 9, 9, 25)]
    texts = [None, "", "\n", "a b c", "one two", "one two\none two"]
    for i in range(60):
        text = [" ".join(letters(rnd, rnd.randrange(1, 30))) for _ in range(3)]
        for form in rnd.sample(forms, 2):
            line = list(form)
            if rnd.random() < 0.5:
                line[rnd.randrange(len(line))] = rnd.choice(["x", "12", "345", "y"])
            text.insert(rnd.randrange(len(text) + 1), " ".join(line))
        texts.append("\n".join(text))
    texts += [texts[10]] * 4 + ["\n".join(" ".join(letters(rnd, 12)) for _ in range(5000)) + "\n" + " ".join(forms[4])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_recurring_lines(rows).collect()}
    assert got == dict(enumerate(plain_version(texts)))
    assert sum(t != texts[i] for i, t in got.items()) > 40


def test_a_notice_leaves_edited_copies_too(spark):
    rnd = random.Random(22)
    notice = " ".join(letters(rnd, 15))
    body = [letters(rnd, 30) for _ in range(6)]
    edited = [list(line) for line in body]
    edited[2][10] = "edited"
    own = ["\n".join(map(" ".join, b)) for b in (body, edited)] + [" ".join(letters(rnd, 40)) for _ in range(6)]
    rows = spark.createDataFrame([(i, f"{t}\n{notice}") for i, t in enumerate(own)], "doc_id long, text string")
    cut = lines.drop_recurring_lines(rows)
    assert {r.doc_id: r.text for r in cut.collect()} == dict(enumerate(own))
    groups = {r.doc_id: r.component_id for r in near_copies.near_copies(cut).collect()}
    assert groups == {i: max(0, i - (i == 1)) for i in range(8)}


def test_clashing_names_are_kept(spark):
    rnd = random.Random(23)
    notice = " ".join(letters(rnd, 15))
    rows = spark.createDataFrame([(i, f"{i} {' '.join(letters(rnd, 9))}\n{notice}") for i in range(4)], "doc_id long, text string")
    named = rows.selectExpr("*", "7 as row", "8 as numbers", "9 as document", "10 as dropped_lines", "11 as `a.b`")
    got = lines.drop_recurring_lines(named)
    assert got.columns == named.columns
    assert {(r.row, r.numbers, r.document, r.dropped_lines, r["a.b"]) for r in got.collect()} == {(7, 8, 9, 1, 11)}


def test_jobs_do_not_grow_with_the_lines_of_a_leaf(spark):
    rnd = random.Random(24)
    context, jobs = spark.sparkContext, []
    for n in (20, 200):
        texts = [f"See also the {' '.join(letters(rnd, 12))}\n{' '.join(letters(rnd, 20))}" for _ in range(n)]
        rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
        context.setJobGroup(f"lines-{n}", "recurring lines")
        assert lines.drop_recurring_lines(rows).agg(F.sum("dropped_lines")).first()[0] == 0
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"lines-{n}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 2  # adaptive execution may skip an empty step
