"""Snapshot and event conversion. The events below are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from linref.operators import cdc
from linref.schemas import EVENT, SNAPSHOT_OBJECT

T = datetime(2024, 5, 1)


def ver(vid, props=None, placement="lines", links=(1,)):
    props = {"11276": ("enum", "19024")} if props is None else props
    pl = None if placement is None else (placement, [(l, 0.0, 1.0, [], None, None) for l in links] if placement == "lines" else None, None)
    return (vid, None, {k: v for k, v in props.items()}, pl)


def event(eid, kind, version=None, original=None, changes=None, pchange=None, version_id=None):
    return (eid, 100 + eid, 915, T, kind, (kind, version, version_id, original, changes, None, pchange))


def test_events_to_deltas_reasons(spark):
    rows = [
        event(1, "created", version=ver(1)),
        event(2, "imported"),
        event(3, "changed", original=None, changes={}),
        event(4, "changed", original=ver(1), pchange=("lines_edited", None)),
        event(5, "created", version=ver(1, props={"11276": ("float", "1.5")})),
        event(6, "removed", original=ver(1)),
        event(7, "changed", original=ver(1), changes={"11277": ("integer", "6")}, version_id=2),
        event(8, "created", version=ver(1, placement="points")),
        event(9, "created"),
        event(10, "renamed"),
        event(1, "created", version=ver(1)),
    ]
    df = spark.createDataFrame(rows, EVENT)
    out = {r.event_id: r for r in cdc.events_to_deltas(df).collect()}
    assert len(out) == 10
    assert {k: v.reason for k, v in out.items()} == {
        1: None, 2: "imported", 3: "missing_original", 4: "unsupported_placement_change",
        5: "unsupported_property", 6: None, 7: None, 8: "unsupported_placement", 9: "missing_version",
        10: "unknown_kind"}
    assert out[1].before is None and out[1].after.placements[0].link_id == 1
    assert out[6].after is None and out[6].before.props == {11276: "19024"}
    assert out[7].after.props == {11276: "19024", 11277: "6"}
    rejects = cdc.event_rejects(cdc.events_to_deltas(df)).count()
    assert rejects == 7


def test_version_patch(spark):
    rows = [event(1, "changed", original=ver(1), changes={"11276": ("enum", "19025"), "5": ("text", "x")},
                  pchange=("replaced", None), version_id=3),
            event(2, "changed", original=ver(1), pchange=("removed", None), version_id=4),
            event(3, "changed", original=ver(1), version_id=5)]
    out = {r.event_id: r for r in cdc.version_patch(spark.createDataFrame(rows, EVENT)).collect()}
    assert out[1].props["11276"].value == "19025" and out[1].props["5"].value == "x"
    assert out[1].placement is None and out[1].version_id == 3
    assert out[2].placement is None
    assert out[3].placement.kind == "lines" and out[3].props["11276"].value == "19024"


def test_snapshot_to_deltas(spark):
    place = ("lines", [(1, 0.5, 0.25, ["1"], "with", "left")], None)
    rows = [
        (1, 1, 915, T, None, {"11276": ("enum", "19024"), "1": ("text", "a")}, place),
        (1, 1, 915, T, None, {"1": ("text", "a"), "11276": ("enum", "19024")}, place),
        (1, 2, 915, T, None, {"11276": ("enum", "19024")}, place),
        (2, 1, 916, T, None, None, place),
        (3, 1, 916, T, None, {"9": ("geometry", "POINT(1 2)")}, place),
        (4, 1, 916, T, None, {}, None),
        (5, 1, 916, T, None, {}, ("turn", None, None)),
        (6, 1, 916, T, None, {}, ("lines", None, None)),
    ]
    out = cdc.snapshot_to_deltas(spark.createDataFrame(rows, SNAPSHOT_OBJECT)).collect()
    reasons = sorted((r.object_id, r.version, r.reason) for r in out)
    assert reasons == [(1, 1, None), (1, 2, None), (2, 1, "missing_properties"), (3, 1, "unsupported_property"),
                       (4, 1, "missing_placement"), (5, 1, "unsupported_placement"), (6, 1, None)]
    one = [r for r in out if r.object_id == 1 and r.version == 1][0]
    assert one.after.placements[0].start_pos == 0.5 and one.after.placements[0].end_pos == 0.25
    assert [r for r in out if r.object_id == 6][0].after.placements == []
