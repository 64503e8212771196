"""Conversations repaired to a regular order of turns, at the least cost.

A repaired conversation has an optional system turn, then user and assistant in turn.
Turns can be kept, given another role, deleted or inserted; blank and repeated ones
have to go, and truncated ones cost extra when they stay.

1. Each conversation becomes a sequence of symbols, one a turn, that say its role
   and fault.
2. Re-Pair: the most frequent pairs of adjacent symbols, over all conversations,
   become symbols of their own, round by round.
3. Each symbol has a matrix: for every state before and after it, the least cost and
   the edits that reach it. A pair's matrix is the min-plus product of its two parts',
   so what conversations share is worked out once.
4. A conversation is the product of its few symbols' matrices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
STAYS_TRUNCATED = 5

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
COMPLETE = (START, ASSISTANT)

BLANK, REPEATED = "b", "d"  # any other symbol is a role's initial, in upper case if the turn is truncated
SPACE = " \t\n\x0b\x0c\r"

#: The edits of a stretch, as a pair of the edits of its two parts; a letter or nothing at the ends.
Rope = str | tuple["Rope", "Rope"]
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += [part[1], part[0]]


def _less(a: tuple[int, Rope], b: tuple[int, Rope]) -> bool:
    """Whether ``a`` costs less, or the same with edits that come first in ASCII order."""
    if a[0] != b[0]:
        return a[0] < b[0]
    return next((x < y for x, y in zip_longest(letters(a[1]), letters(b[1]), fillvalue="") if x != y), False)


def product(first: Matrix, second: Matrix) -> Matrix:
    best: Matrix = {}
    for (i, k), (cost, edits) in first.items():
        for (l, j), (more, others) in second.items():
            if k == l:
                new = (cost + more, (edits, others))
                if (i, j) not in best or _less(new, best[i, j]):
                    best[i, j] = new
    return best


#: Turns put in before a turn or at the end: none, one or two; more never pay.
INSERTED: Matrix = {(i, i): (0, "") for i in NEXT} | {(i, j): (COST[INSERT], INSERT) for i, j in NEXT.items()} | {
    (START, ASSISTANT): (2 * COST[INSERT], INSERT * 2), (SYSTEM, ASSISTANT): (2 * COST[INSERT], INSERT * 2)}


def symbol_matrix(symbol: str) -> Matrix:
    edits: Matrix = {(i, i): (COST[DELETE], DELETE) for i in NEXT}
    if symbol not in (BLANK, REPEATED):
        extra = STAYS_TRUNCATED if symbol.isupper() else 0
        role = symbol.lower()
        if role == "s":
            edits[START, SYSTEM] = (extra, KEEP)
        for i, j in NEXT.items():
            edit = KEEP if role == {USER: "u", ASSISTANT: "a"}[j] else REROLE
            edits[i, j] = (COST[edit] + extra, edit)
    return product(INSERTED, edits)


class Repairs:
    """Cheapest edits of symbol sequences under a grammar; ``rules`` maps a symbol to its pair, oldest first."""

    def __init__(self, rules: dict[str, str], most_kept: int = 100_000):
        self.rules, self.most_kept = rules, most_kept
        self.matrices: dict[str, Matrix] = {s: symbol_matrix(s) for s in (*"suaoSUAO", BLANK, REPEATED)}
        for symbol, (a, b) in rules.items():
            self.matrices[symbol] = product(self.matrices[a], self.matrices[b])
        self.known: dict[str, tuple[int, str]] = {}

    def _matrix(self, symbols: str) -> Matrix:
        if len(symbols) == 1:
            return self.matrices[symbols]
        half = len(symbols) // 2
        return product(self._matrix(symbols[:half]), self._matrix(symbols[half:]))

    def cheapest(self, sequence: str) -> tuple[int, str]:
        """Cost and edits of a sequence."""
        if sequence not in self.known:
            whole = product(self._matrix(compress(sequence, self.rules)), INSERTED) if sequence else INSERTED
            best = None
            for state in COMPLETE:
                if (START, state) in whole and (best is None or _less(whole[START, state], best)):
                    best = whole[START, state]
            if len(self.known) >= self.most_kept:
                self.known.clear()
            self.known[sequence] = best[0], "".join(letters(best[1]))
        return self.known[sequence]


def compress(sequences: str, rules: dict[str, str]) -> str:
    for symbol, pair in rules.items():
        sequences = sequences.replace(pair, symbol)
    return sequences


def learn_rules(sequences: DataFrame, rounds: int = 8) -> dict[str, str]:
    """Re-Pair over the column ``symbols`` of all rows.

    A round counts all adjacent pairs and replaces the most frequent ones that share no
    symbol, so that none changes another's count. The driver sees pairs of symbols,
    whose number the rounds bound, however many conversations there are.
    """
    rules: dict[str, str] = {}
    for _ in range(rounds):
        def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = Counter()
            for batch in batches:
                text = compress("\n".join(batch["symbols"]), rules)
                counts.update(a + b for a, b in zip(text, text[1:]) if a != "\n" != b)
            if counts:
                yield pd.DataFrame({"pair": list(counts), "n": list(counts.values())})

        counted = sequences.select("symbols").mapInPandas(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        taken: set[str] = set()
        for row in sorted(counted.where("n > 1").collect(), key=lambda r: (-r.n, r.pair)):
            if not taken & {*row.pair}:
                taken |= {*row.pair}
                rules[chr(0x100 + len(rules))] = row.pair
        if not taken:
            break
    return rules


def _symbols(initials: pd.Series, ends: pd.Series, keys: pd.Series) -> pd.DataFrame:
    """Symbols of the turns of each conversation, and how many neighbours do not fit.

    A turn is given by its role's initial, its text's last character and a hash of both.
    """
    rows = []
    for initials, ends, keys in zip(initials, ends, keys):
        seen, symbols = set(), []
        for role, end, key in zip(initials, ends, keys):
            known = role if role in ("s", "u", "a") else "o"
            symbols.append(BLANK if not end else REPEATED if key in seen else known if end in ".!?" else known.upper())
            seen.add(key)
        rows.append(("".join(symbols), sum((a, b) not in (("s", "u"), ("u", "a"), ("a", "u")) for a, b in zip(initials, initials[1:]))))
    return pd.DataFrame(rows, columns=["symbols", "illegal"])


def _final_turns(symbols: str, edits: str) -> list[tuple[int, str | None]]:
    """For each turn of the repaired conversation its old place (none: -1) and new role (none: as it was)."""
    turns, place, state = [], 0, START
    for edit in edits:
        if edit != DELETE:
            state = SYSTEM if edit == KEEP and symbols[place].lower() == "s" else NEXT[state]
            role = None if edit == KEEP else "user" if state == USER else "assistant"
            turns.append((-1 if edit == INSERT else place, role))
        place += edit != INSERT
    return turns


def repair_conversations(turns: DataFrame, rounds: int = 8) -> DataFrame:
    """One row per conv_id with its faults, the cheapest edits and the repaired ``turns`` (role, text).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows are
    ordered by turn (null first), then role and text. Null roles and texts count as
    empty. ``gaps`` are missing turn numbers. The first fault of a turn counts:
    ``blank``, ``duplicate`` (role and text as in an earlier turn) or ``truncated`` (no full
    stop, exclamation or question mark at its end). ``illegal`` counts neighbours
    whose roles cannot follow each other. ``audit`` has a letter per edit: keep, rerole,
    delete or insert; of equally cheap edits the first in ASCII order are taken. Roles
    are told apart by their initials. One conversation must fit in one row.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("old"))
    numbers = F.filter(F.transform("old", lambda t: t.turn), lambda n: n.isNotNull())
    symbols = F.pandas_udf(_symbols, "symbols string, illegal long")
    read = stored(ordered.withColumn("found", symbols(
        F.transform("old", lambda t: F.left(t.role, F.lit(1))),
        F.transform("old", lambda t: F.right(F.rtrim(t.text, F.lit(SPACE)), F.lit(1))),
        F.transform("old", lambda t: F.xxhash64(t.role, t.text)))).select(
        "conv_id", "old", "found.*", F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(
            F.array_distinct(numbers)), F.lit(0)).cast("long").alias("gaps")), "turn-symbols")
    rules = learn_rules(read, rounds)

    @F.pandas_udf("struct<cost bigint, audit string, final array<struct<place int, role string>>>")
    def repaired(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        repairs = Repairs(rules)
        for batch in batches:
            found = [repairs.cheapest(symbols) for symbols in batch]
            yield pd.DataFrame({
                "cost": [cost for cost, _ in found], "audit": [edits for _, edits in found],
                "final": [[dict(place=p, role=r) for p, r in _final_turns(s, edits)] for s, (_, edits) in zip(batch, found)]})

    def number_of(faults: str) -> Column:
        return F.regexp_count("symbols", F.lit(faults)).cast("long")

    old = lambda t: F.get("old", F.when(t.place >= 0, t.place))
    return read.withColumn("new", repaired("symbols")).select(
        "conv_id", "gaps", number_of(BLANK).alias("blank"), number_of(REPEATED).alias("duplicate"),
        number_of("[SUAO]").alias("truncated"), "illegal", "new.cost", "new.audit", F.transform("new.final", lambda t: F.struct(
            F.coalesce(t.role, old(t).role).alias("role"), F.coalesce(old(t).text, F.lit("")).alias("text"))).alias("turns"))
