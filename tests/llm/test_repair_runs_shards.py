"""Repaired conversations, periodic runs and shards against plain versions, on made-up rows."""

import random
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import repair, runs, shards


def cheapest_by_trial(symbols):
    """Try all edits of a short sequence, with up to four insertions."""
    best = [(10 ** 9, "")]

    def go(i, roles, cost, edits, inserted):
        if i == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, edits))
        if not re.match("(s?(ua)*u?)?$", roles):
            return
        if inserted < 4:
            for role in "ua":
                go(i, roles + role, cost + 5, edits + "I", inserted + 1)
        if i < len(symbols):
            go(i + 1, roles, cost + 2, edits + "D", inserted)
            if symbols[i] not in "bd":
                extra = 5 * symbols[i].isupper()
                go(i + 1, roles + symbols[i].lower(), cost + extra, edits + "K", inserted)
                for role in "ua":
                    go(i + 1, roles + role, cost + extra + 1, edits + "R", inserted)

    go(0, "", 0, "", 0)
    return best[0]


def test_edits_equal_trying_all(spark):
    rnd = random.Random(1)
    sequences = ["".join(rnd.choices("suaoUAbd", k=rnd.randrange(6))) for _ in range(150)]
    rules = repair.learn_rules(spark.createDataFrame([(s,) for s in sequences], "symbols string"))
    assert rules and all(len(pair) == 2 for pair in rules.values())
    for grammar in ({}, rules):
        repairs = repair.Repairs(grammar)
        assert [repairs.cheapest(s) for s in sequences] == [cheapest_by_trial(s) for s in sequences]
    long = "ua" * 20_000 + "b"
    assert repair.Repairs(rules).cheapest(long) == (2, "K" * 40_000 + "D")


def test_conversations_are_repaired(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. "),
            (1, None, None, None), (2, 0, "assistant", "cut off"), (3, 5, "user", "One?"), (3, 6, "user", "Two."),
            (None, 1, "user", "x.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as old", "2 as symbols")
    got = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].truncated, got[1].illegal) == (2, 1, 1, 0, 2)
    assert (got[1].cost, got[1].audit) == (4, "DKKDK")
    assert [tuple(t) for t in got[1].turns] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. ")]
    assert (got[2].cost, got[2].audit, got[2].truncated, got[2].turns) == (2, "D", 1, [])
    assert (got[3].audit, [tuple(t) for t in got[3].turns]) == ("KR", [("user", "One?"), ("assistant", "Two.")])
    assert got[None].audit == "DI"[:len(got[None].audit)] and len(got) == 4
    assert repair.repair_conversations(turns.limit(0)).count() == 0


def runs_by_definition(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            start, length = i - q, end - i + q
            smaller = any(all(words[k] == words[k - p] for k in range(start + p, end)) for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_their_definition():
    rnd = random.Random(2)
    for trial in range(600):
        words = rnd.choices("ab" if trial % 2 else "abcde", k=rnd.randrange(40))
        for _ in range(trial % 3):
            part = rnd.choices("abc", k=rnd.randrange(1, 9))
            words[rnd.randrange(len(words) + 1):0] = part * rnd.randrange(2, 7) + part[:rnd.randrange(len(part))]
        got = runs.periodic_runs(np.array([ord(w) for w in words], np.int64))
        assert [tuple(r) for r in got.tolist()] == runs_by_definition(words)
    assert runs.periodic_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


def test_texts_lose_what_a_run_repeats(spark):
    texts = [None, "", " \n", "a b c", "so so so so  so so it goes", "x " + "on and on " * 30, "y y y", "y y y", "é ö " * 4]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "3 as runs", "4 as document")
    got = {r.doc_id: r for r in runs.collapse_runs(rows).collect()}
    assert [got[i].collapsed for i in range(9)] == ["", "", "", "a b c", "so it goes", "x on and on", "y y y", "y y y", "é ö"]
    assert [tuple(r) for r in got[5].runs] == [(1, 90, 3)] and got[4].document == 4 and got[3].runs == []
    digest = {r.doc_id: r for r in runs.run_digest(rows).collect()}
    assert (digest[5].start, digest[5].length, digest[5].period, digest[5].exponent_milli) == (1, 90, 3, 30_000)
    assert digest[3].start is None and digest[3].n_runs == 0
    assert runs.run_digest(rows.limit(0)).count() == 0


def test_shards_are_near_equal_and_gapless(spark):
    rnd = random.Random(3)
    texts = [f"{i}" + "x" * rnd.randrange(2990) for i in range(900)] + ["copy " * 100] * 600 + ["few " * 90] * 5 + [None, ""]
    rows = spark.createDataFrame([(i if i % 50 else None, t, 7, 8) for i, t in enumerate(texts)], "doc_id long, text string, shard int, place int")
    size = F.octet_length("text") + 8

    def deal(frame, n=24):
        return shards.assign_shards(frame, size, F.col("text"), n).collect()

    got = deal(rows)
    assert sorted((r.doc_id or 0, r.text or "", r.place) for r in got) == sorted((i if i % 50 else 0, t or "", 8) for i, t in enumerate(texts))
    sizes, slots, homes = [0] * 24, [[] for _ in range(24)], {}
    for r in got:
        sizes[r.shard] += len(r.text) + 8 if r.text is not None else 0
        slots[r.shard].append(r.slot)
        homes.setdefault(r.text, set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sizes) - min(sizes) <= 2 * max(3000, 0.05 * sum(sizes) / 24)
    assert all(len(h) == 1 for t, h in homes.items() if t != "copy " * 100)
    assert sorted(map(str, got)) == sorted(map(str, deal(rows.repartition(7))))
    assert {r.shard for r in deal(rows.limit(3), 50)} <= set(range(50)) and deal(rows.limit(0)) == []
