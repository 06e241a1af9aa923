"""Dialogue repair against a search that keeps every cheapest edit list in full."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from linref.llm import repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string, start int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def least(roles, faults):
    """(cost, audit, repaired roles) of the cheapest edits, by listing the best audit for each state after each turn."""
    def with_inserts(states):
        found = dict(states)
        for _ in range(3):
            for last, (cost, audit, out) in list(found.items()):
                for role in FOLLOWS[last].replace("s", ""):
                    found[role] = min(found.get(role, (99999,)), (cost + 5, audit + "I", (*out, (None, role))))
        return found

    states = with_inserts({"": (0, "", ())})
    for i, (role, fault) in enumerate(zip(roles, faults)):
        after = {}
        for last, (cost, audit, out) in states.items():
            options = [(last, (cost + 2, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                options += [(to, (cost + more + (to != role), audit + ("K" if to == role else "R"), (*out, (i, to))))
                            for to in FOLLOWS[last] if to == role or to != "s"]
            for to, option in options:
                after[to] = min(after.get(to, (99999,)), option)
        states = with_inserts(after)
    return min(states[s] for s in ("", "a") if s in states)


@pytest.mark.parametrize("piece", [1, 3, 4096])
def test_search_finds_the_least_of_the_cheapest_edits(monkeypatch, piece):
    monkeypatch.setattr(repair, "PIECE_TURNS", piece)
    draw, names = random.Random(piece), (None, "truncated", "blank")
    for _ in range(3000):
        turns = [(draw.choice("suuaaao"), draw.choice((0, 0, 0, 1, 2))) for _ in range(draw.randint(0, 9))]
        codes = "".join(c for t in turns for c, known in repair._CODES.items() if known == t)
        cost, moves = repair.repair(codes)
        assert (cost, moves.translate(repair.AUDIT_LETTERS)) == least([r for r, _ in turns], [names[f] for _, f in turns])[:2]


def plain(turns):
    """The report and repaired lines of one conversation."""
    turns = sorted(((n is not None, n or 0, r if r is not None else " ", t if t is not None else " ") for n, r, t in turns),
                   key=lambda t: (*t[:3], hashlib.md5(t[3].encode()).hexdigest()))
    seen, faults = set(), []
    for _, _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = [n for known, n, _, _ in turns if known]
    roles = [r[:1] for _, _, r, _ in turns]
    cost, audit, out = least(roles, faults)
    names = {"u": "user", "a": "assistant"}
    lines = [f"{turns[i][2] if roles[i] == to else names[to]}:{turns[i][3]}" if i is not None else f"{names[to]}:" for i, to in out]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit), lines


def test_reports_and_texts_equal_a_plain_repair(spark):
    draw = random.Random(2)
    texts = ["Hello there.", "Yes!", "What is it?", "It ends in the", "", " \n", None, "Fine. \n", "Å?"]  # made-up turns, some damaged on purpose
    talks = {i: [(draw.choice([None, *range(9)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), draw.choice(texts))
                 for _ in range(draw.randint(1, 9))] for i in range(150)}
    talks[None] = [(n, ["user", "assistant"][n % 2], f"Line {n}.") for n in range(9000)]  # rows without an id, more than one piece
    talks[500] = [(0, "user", "a long text " * 50_000 + ".")]
    rows = [(i, *t, "old", 1) for i, talk in talks.items() for t in talk]
    report, turns = repair.repair_dialogues(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r[0]: tuple(r)[1:] for r in report.collect()}
    hashes = {r[0]: r[1] for r in repair.dialogue_digests(turns).collect()}
    for i, talk in talks.items():
        if i is None:
            assert found[i] == (0, 0, 0, 0, 0, 0, "K" * 9000)
            lines = [f"{r}:{t}" for _, r, t in talk]
        else:
            expected, lines = plain(talk)
            assert found[i] == expected
        assert hashes.get(i) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_rows(spark):
    report, turns = repair.repair_dialogues(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and turns.collect() == [] and repair.dialogue_digests(turns.withColumn("x", F.lit(1))).collect() == []
