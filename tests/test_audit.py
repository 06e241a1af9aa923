"""Rejected pairs, the index audit and the register-to-index job against record-by-record computations."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import pytest

import brute
from helpers import EV6, index_of, obj, records, sec
from linref.operators.deltas import delta_source
from linref.operators.references import build_index
from linref.plans import audit, jobs
from linref.schemas import EVENT, SNAPSHOT_OBJECT
from linref.sources.tables import read_table

PARTS = {915: [(11276, brute.CATS), (11278, brute.PHASES), (11277, None)], 916: [(11281, None), (11284, None)]}


def first_bad(extent):
    props = dict(extent[6])
    for pid, codes in PARTS[extent[5]]:
        value = props.get(pid)
        number = brute.int32(value)
        problem = ("missing_part" if value is None else "not_integer" if number is None
                   else "unknown_code" if codes and number not in codes else None)
        if problem:
            return pid, value, problem
    return None


def rejected(live):
    live = [x for x in live if not math.isnan(x[1]) and not math.isnan(x[2])]
    found = Counter()
    for a in (x for x in live if x[5] == 915):
        for b in (x for x in live if x[5] == 916 and x[0] == a[0]):
            bad = first_bad(a) or first_bad(b)
            if bad and a[1] < b[2] and b[1] < a[2]:
                found[(a[0], a[4], a[3], b[4], b[3], *bad)] += 1
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_pairs(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = [r.asDict() for r in read_table(spark, tables, "delta_records").collect()]
    assert Counter(map(tuple, audit.key_pair_rejects(spark, tables).collect())) == rejected(brute.live_extents(rows))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_compares_index_and_newest_images(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = [r.asDict() for r in read_table(spark, tables, "delta_records").collect()]
    last = {}
    for r in rows:
        reason, before, after = brute.decode(r["value"])
        if reason is None:
            owner = (after or before)["object_id"]
            if owner not in last or r["offset"] > last[owner][0]:
                last[owner] = (r["offset"], after)
    expected = brute.link_references([x for _, after in last.values() for x in brute.extents(after)])
    indexed = brute.link_references(brute.live_extents(rows))
    want = {(*x, "stale") for x in indexed - expected} | {(*x, "missing") for x in expected - indexed}
    found = [(r["link_id"], *r[2:]) for r in audit.index_audit(spark, tables).collect()]
    assert len(found) == len(want) and set(found) == want


def test_current_extents_follow_the_newest_image(spark):
    moved = obj(1, 915, EV6, 11)
    feed = records(spark, [(None, obj(1, 915, EV6, 10)), (None, obj(2, 916, sec(), 10)), (None, moved), (obj(2, 916, sec(), 10), None)])
    assert [(r["object_id"], r["link_id"]) for r in audit.current_extents(delta_source(feed)).collect()] == [(1, 11)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_register_to_index(spark, data_root, folder):
    tables, best = f"{data_root}/{folder}", {}
    for r in (r.asDict(recursive=True) for r in jobs.backfill_then_updates(spark, tables).collect()):
        sides = []
        for o in (r["before"], r["after"]):
            sides.append(brute.extents(o and {**o, "placements": [
                (p["link_id"], p["start_pos"], p["end_pos"]) for p in o["placements"]]}))
        for x in sides[0] ^ sides[1]:
            key = brute._nan_key(x)
            if key not in best or r["seq"] > best[key][0]:
                best[key] = (r["seq"], x in sides[1], x)
    index = brute.index(brute.link_references([x for _, live, x in best.values() if live]))
    assert index_of(audit.register_to_index(spark, tables)) == {brute.key_text(k): v for k, v in index.items()}


def test_the_register_job_joins_its_extents_once(spark, tmp_path, monkeypatch):
    """The index and the rejected pairs are read from one written overlap join."""
    def row(object_id, type_id, props):
        return (object_id, 1, type_id, datetime(2024, 1, 1), None, {k: ("integer", v) for k, v in props.items()},
                ("lines", [(7, 0.0, 1.0, None, None, None)], None))
    tables = {"road_objects": ([row(1, 915, EV6), row(2, 916, sec()), row(3, 916, sec("x"))], SNAPSHOT_OBJECT), "object_events": ([], EVENT),
              "feed_types": ([(t, str(t), f"objects-{t}", True) for t in (915, 916)], "type_id int, name string, topic string, enabled boolean")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    plans = []

    def build(references):
        plans.append(references._jdf.queryExecution().executedPlan().toString())
        return build_index(references)
    monkeypatch.setattr(audit, "build_index", build)
    assert index_of(audit.register_to_index(spark, str(tmp_path))) == {"EV6 S1D1": [7]}
    assert len(plans) == 1 and "Join" not in plans[0]
