"""Repairing the structure of dialogues at least cost: an optional system turn, then user and assistant in turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linref.llm.arrow import bound_batches
from linref.operators.order import rank_in_order
from linref.session import stage_table

#: Turns that are searched at a time; longer dialogues are repaired piece by piece, with the same result.
PIECE_TURNS = 4096

# States of a repaired dialogue: nothing yet, after system, after user, after assistant; and the role that may follow.
_NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
_DONE = (0.0, inf, inf, 0.0)
_SOUND, _CUT, _DROP = range(3)
# A turn's code is a letter for its role (s, u, a or other) and its fault.
_CODES = {chr(65 + 3 * i + fault): (role, fault) for i, role in enumerate("suao") for fault in (_SOUND, _CUT, _DROP)}


def _turn_moves(role: str, fault: int, state: int) -> list[tuple[str, int, int]]:
    """(move, cost, next state) for one turn, in order of the edits' initials D, K, R."""
    moves = [("D", 2, state)]
    if fault != _DROP:
        more = 5 if fault == _CUT else 0
        if role in _NEXT[state]:
            moves.append(("K", more, _NEXT[state][role]))
        moves += [(to, 1 + more, after) for to, after in _NEXT[state].items() if to != "s"]
    return moves


# Moves: D delete, K keep, u and a change the role to user or assistant, U and A insert such a turn.
_MOVES = {code: [_turn_moves(*turn, state) for state in range(4)] for code, turn in _CODES.items()}
_INSERTS = [[(to.upper(), 5, after) for to, after in _NEXT[state].items() if to != "s"] for state in range(4)]
_BACK = {code: [[(cost, state) for state in range(4) for _, cost, after in moves[state] if after == target] for target in range(4)]
         for code, moves in _MOVES.items()}
_BACK_INSERTS = [[(cost, state) for state in range(4) for _, cost, after in _INSERTS[state] if after == target] for target in range(4)]
AUDIT_LETTERS = str.maketrans("uaUA", "RRII")


def cheapest_edits(codes: str, state: int = 0, ends: tuple[float, ...] = _DONE, last: bool = True) -> tuple[float, str, int]:
    """(cost, moves, final state) of the cheapest way through the turns; of equally cheap ones, that with the least audit.

    Two searches, from the start and from the end (whose states cost ``ends``), settle points of the edit lattice in order of
    cost. They stop when nothing open can be on a path as cheap as the best one, so that all crossings of
    that cost are known. The least audit is then read off the paths through these crossings. Turns may be inserted after the last turn only if
    ``last``.
    """
    n = len(codes)

    def onward(point):
        i, q = point
        inserts = [(m, c, (i, after)) for m, c, after in _INSERTS[q]] if i < n or last else []
        turn = [(m, c, (i + 1, after)) for m, c, after in _MOVES[codes[i]][q]] if i < n else []
        return turn[:1] + inserts + turn[1:]  # D, I, K, R

    def backward(point):
        i, q = point
        inserts = [(c, (i, before)) for c, before in _BACK_INSERTS[q]] if i < n or last else []
        return inserts + ([(c, (i - 1, before)) for c, before in _BACK[codes[i - 1]][q]] if i else [])

    ahead, behind = {(0, state): 0.0}, {(n, q): c for q, c in enumerate(ends) if c < inf}
    forward, reverse = [(0.0, (0, state))], sorted((c, p) for p, c in behind.items())
    reached, settled, best = {}, set(), inf
    while forward and reverse and forward[0][0] + reverse[0][0] <= best:
        if forward[0][0] <= reverse[0][0]:
            cost, point = heappop(forward)
            if point in reached:
                continue
            reached[point] = cost
            best = min(best, cost + behind.get(point, inf))
            for _, more, to in onward(point):
                if cost + more < ahead.get(to, inf):
                    ahead[to] = cost + more
                    heappush(forward, (cost + more, to))
        else:
            cost, point = heappop(reverse)
            if point in settled:
                continue
            settled.add(point)
            best = min(best, cost + ahead.get(point, inf))
            for more, to in backward(point):
                if cost + more < behind.get(to, inf):
                    behind[to] = cost + more
                    heappush(reverse, (cost + more, to))

    def closes(cost: float, point) -> bool:
        return cost + behind.get(point, inf) == best

    through = [p for p, cost in reached.items() if closes(cost, p) or any(closes(cost + more, to) for _, more, to in onward(p))]
    useful = set(through)
    while through:
        point = through.pop()
        for more, before in backward(point):
            if before not in useful and reached.get(before, inf) + more == reached[point]:
                useful.add(before)
                through.append(before)

    moves, cost, point = [], 0.0, (0, state)
    while not (point[0] == n and cost + ends[point[1]] == best):
        move, more, point = next(step for step in onward(point)
                                 if closes(cost + step[1], step[2]) or step[2] in useful and reached[step[2]] == cost + step[1])
        moves.append(move)
        cost += more
    return best, "".join(moves), point[1]


def repair(codes: str) -> tuple[int, str]:
    """(cost, moves) for a dialogue of any length.

    Long dialogues are cut into pieces. From the last piece back, the cost of what follows is found for each state between
    two pieces; then the pieces are repaired in order.
    """
    pieces = [codes[i:i + PIECE_TURNS] for i in range(0, len(codes), PIECE_TURNS)] or [""]
    ends = [_DONE]
    for i in range(len(pieces) - 1, 0, -1):
        ends.append(tuple(cheapest_edits(pieces[i], q, ends[-1], i == len(pieces) - 1)[0] for q in range(4)))
    total, state, moves = None, 0, []
    for i, piece in enumerate(pieces):
        cost, part, state = cheapest_edits(piece, state, ends[-1 - i], i == len(pieces) - 1)
        total = int(cost) if total is None else total
        moves.append(part)
    return total, "".join(moves)


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch["codes"].to_pylist()
        found = [repair(c) for c in codes]
        roles = ["".join(_CODES[x][0] for x in c) for c in codes]
        illegal = [sum(r[i:i + 2] not in ("su", "ua", "au") for i in range(len(r) - 1)) for r in roles]
        yield pa.RecordBatch.from_arrays([batch["start"], pa.array(illegal, pa.int64()), pa.array([c for c, _ in found], pa.int64()),
                                          pa.array([m for _, m in found], pa.string())], ["start", "illegal", "cost", "moves"])


def _remaining_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the moves leave: their place, the position of the turn they come from (none if inserted) and a new role."""
    new = {"u": "user", "a": "assistant", "U": "user", "A": "assistant", "K": None}
    for batch in batches:
        for start, moves in zip(batch["start"].to_pylist(), batch["moves"].to_pylist()):
            position = start
            for a in range(0, len(moves), 100_000):
                some = moves[a:a + 100_000]
                old = np.array([m not in "UA" for m in some], dtype=bool)
                at = position + np.cumsum(old) - 1
                position += int(old.sum())
                left = [i for i, m in enumerate(some) if m != "D"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start] * len(left), pa.int64()), pa.array([a + i for i in left], pa.int64()),
                     pa.array([int(at[i]) if old[i] else None for i in left], pa.int64()), pa.array([new[some[i]] for i in left], pa.string())],
                    ["start", "place", "position", "new_role"])


def repair_dialogues(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(report, repaired turns) of dialogues that should be an optional system turn followed by user and assistant in turn, or nothing.

    Turns are taken by number (null first), then role and text. A turn's first fault counts: ``blank`` text, a ``duplicate`` of an earlier
    role and text, or ``truncated``: no mark of . ! ? at the end. Keeping a turn costs 0, making it the user's or assistant's 1, deleting it 2 (blank
    ones and duplicates must go), inserting an empty turn 5; a truncated turn that stays costs 5 more. ``audit`` lists the initials
    of the cheapest edits (Keep, Rerole, Delete, Insert), the least in ASCII order among equals. Roles are told apart by their
    first letter.

    The report has one row per conversation: gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours that may not follow
    each other), cost and audit. The repaired turns are (conversation, place, role, text), ``place`` rising within each.

    Null role and text count as one space; null ids form one conversation; repeated rows are duplicates. Empty tables give no rows.
    Other columns are not read. Texts are never gathered by conversation, only a letter for each turn.
    """
    bound_batches(turns.sparkSession)
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(order).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text")).withColumn("digest", F.md5("text"))
    rows = rank_in_order(rows, [F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")])
    first = rows.groupBy("conversation", "role", "digest").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("new"))
    tail = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(tail == "", "blank").when(F.col("new").isNull(), "duplicate").when(~tail.isin(*".!?"), "truncated"))
    initial = F.substring("role", 1, 1)
    coded = rows.withColumn("tail", tail).join(first, "position", "left").withColumn("fault", fault).select(
        "conversation", "turn", "position", "fault", _code(initial, F.col("fault")).alias("code"))
    coded = stage_table(coded, "turn-codes")

    def joined(values: str, by: str) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(by, values))), lambda x: x[values]), "")

    spans = coded.groupBy("conversation", F.floor(F.col("position") / PIECE_TURNS).alias("span")).agg(
        joined("code", "position").alias("codes"), F.min("position").alias("start"))
    codes = spans.groupBy("conversation").agg(joined("codes", "span").alias("codes"), F.min("start").alias("start"))
    repaired = stage_table(codes.select("start", "codes").mapInArrow(_repair_all, "start bigint, illegal bigint, cost bigint, moves string"), "repairs")

    counts = coded.groupBy("conversation").agg(
        F.min("position").alias("start"), F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count(F.when(F.col("fault") == name, 1)).alias(name) for name in ("blank", "duplicate", "truncated")])
    report = counts.join(repaired, "start").select(F.col("conversation").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                                                   F.translate("moves", "uaUA", "RRII").alias("audit"))
    left = repaired.select("start", "moves").mapInArrow(_remaining_turns, "start bigint, place bigint, position bigint, new_role string")
    left = left.join(counts.select("start", "conversation"), "start").join(rows.select("position", "role", "text"), "position", "left")
    return report, left.select(F.col("conversation").alias(conversation), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _code(initial: Column, fault: Column) -> Column:
    """The letter of ``_CODES`` for a role's initial and a fault."""
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.when(initial != "", initial)), F.lit(0)), F.lit(4)) - 1
    kind = F.when(fault.isNull(), _SOUND).when(fault == "truncated", _CUT).otherwise(_DROP)
    return F.char(65 + 3 * role + kind)


def dialogue_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """(conversation, sha256): the checksum of each dialogue, written as ``role:text`` lines in order of ``place``.

    Each conversation is read turn by turn by one task, which holds one batch of turns at a time, however long the dialogue is.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = running = None
        for batch in batches:
            done = []
            for key, line in zip(batch["key"].to_pylist(), batch["line"].to_pylist()):
                if running is None or key != current:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = key, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], batch["key"].type), pa.array([h for _, h in done], pa.string())], ["key", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch["key"].type), pa.array([running.hexdigest()])], ["key", "sha256"])

    lines = turns.select(F.col(conversation).alias("key"), "place", F.concat_ws(":", "role", "text").alias("line"))
    kind = turns.schema[conversation].dataType.simpleString()
    return lines.repartition("key").sortWithinPartitions("key", "place").mapInArrow(digest, f"key {kind}, sha256 string").withColumnRenamed("key", conversation)
