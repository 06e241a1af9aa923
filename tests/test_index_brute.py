"""The index jobs on the test tables against a record-by-record Python computation."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import duckdb
import pytest

import brute
from linref.plans import jobs


def _rows(d):
    con = duckdb.connect()
    q = f"""select topic, "partition", "offset", value, record_time from '{d}/delta_records.parquet'"""
    return [dict(zip(["topic", "partition", "offset", "value", "record_time"], r)) for r in con.execute(q).fetchall()]


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_build_reference_index(spark, tables):
    exp = brute.index(brute.link_references(brute.live_extents(_rows(tables))))
    got = {(r.category, r.phase, r.road_number, r.section, r.subsection): list(r.link_ids)
           for r in jobs.build_reference_index(spark, tables).collect()}
    assert got == exp
    for r in jobs.build_reference_index(spark, tables).collect():
        assert r.reference == brute.key_text((r.category, r.phase, r.road_number, r.section, r.subsection))
        assert r.link_count == len(r.link_ids)


def test_index_as_of(spark, tables):
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    exp = brute.index(brute.link_references(brute.live_extents(_rows(tables), until=t)))
    got = {(r.category, r.phase, r.road_number, r.section, r.subsection): list(r.link_ids)
           for r in jobs.index_as_of(spark, tables).collect()}
    assert got == exp


def test_link_references_and_sets(spark, tables):
    exp = brute.link_references(brute.live_extents(_rows(tables)))
    got = {(r.link_id, r.category, r.phase, r.road_number, r.section, r.subsection)
           for r in jobs.link_references(spark, tables).collect()}
    assert got == exp
    sets = {r.link_id: list(r.references) for r in jobs.link_key_sets(spark, tables).collect()}
    for link, refs in sets.items():
        keys = sorted((k[1:] for k in exp if k[0] == link), key=brute.key_sort_key)
        assert refs == [brute.key_text(k) for k in keys]


def test_reference_changes(spark, tables):
    rows = _rows(tables)
    t1, t2 = datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2025, 7, 1, tzinfo=timezone.utc)
    old = brute.link_references(brute.live_extents(rows, until=t1))
    new = brute.link_references(brute.live_extents(rows, until=t2))
    exp = {(k, True) for k in old - new} | {(k, False) for k in new - old}
    got = {((r.link_id, r.category, r.phase, r.road_number, r.section, r.subsection), r.removed)
           for r in jobs.reference_changes(spark, tables).collect()}
    assert got == exp


def test_daily_reference_index(spark, tables):
    rows = _rows(tables)
    days = sorted({r["record_time"].date() for r in rows})
    ever = set()
    for d in days:
        end = datetime(d.year, d.month, d.day, 23, 59, 59, 999999, tzinfo=timezone.utc)
        ever |= set(brute.index(brute.link_references(brute.live_extents(rows, until=end))))
    final = brute.index(brute.link_references(brute.live_extents(rows)))
    got = {(r.category, r.phase, r.road_number, r.section, r.subsection): list(r.link_ids)
           for r in jobs.reference_index(spark, tables).collect()}
    assert set(got) == ever
    for k, links in got.items():
        assert links == final.get(k, [])


def test_incremental_update_matches_full(spark, tables):
    from linref.plans.incremental import index_incremental_update
    rows = _rows(tables)
    t = datetime(2025, 7, 1, tzinfo=timezone.utc)
    old = brute.link_references(brute.live_extents(rows, until=t))
    new = brute.link_references(brute.live_extents(rows))
    exp = {(k, True) for k in old - new} | {(k, False) for k in new - old}
    got = {((r.link_id, r.category, r.phase, r.road_number, r.section, r.subsection), r.removed)
           for r in index_incremental_update(spark, tables).collect()}
    assert got == exp
