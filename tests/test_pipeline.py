"""Behaviour of the index pipeline on small hand-built feeds (road system A = EV6, section B)."""

from __future__ import annotations

import pytest

from helpers import EV6, index_of, obj, records, sec
from linref.operators.extents import extent_state
from linref.operators.deltas import delta_source, split_rejects
from linref.plans.index import reference_index_of
from linref.plans.store import IndexStore
from linref.session import new_work_dir

KEY = "EV6 S1D1"


def run(spark, deltas):
    return index_of(reference_index_of(records(spark, deltas)))


def test_overlap(spark):
    assert run(spark, [(None, obj(1, 915, EV6, 1)), (None, obj(2, 916, sec(), 1))]) == {KEY: [1]}


def test_disjoint(spark):
    assert run(spark, [(None, obj(1, 915, EV6, (1, 0.0, 0.5))),
                       (None, obj(2, 916, sec(), (1, 0.6, 1.0)))]) == {}


def test_placement_added_and_removed(spark):
    a1, a12 = obj(1, 915, EV6, 1), obj(1, 915, EV6, 1, 2)
    b = obj(2, 916, sec(), 1, 2)
    assert run(spark, [(None, a1), (None, b)]) == {KEY: [1]}
    assert run(spark, [(None, a1), (None, b), (a1, a12)]) == {KEY: [1, 2]}
    assert run(spark, [(None, a12), (None, b), (a12, a1)]) == {KEY: [1]}


def test_object_deleted_keeps_empty_key_in_store(spark):
    a, b = obj(1, 915, EV6, 1), obj(2, 916, sec(), 1)
    assert run(spark, [(None, a), (None, b), (a, None)]) == {}
    store = IndexStore(spark, new_work_dir(spark, "t5"))
    store.apply_batch(records(spark, [(None, a), (None, b)]), 0)
    assert index_of(store.index()) == {KEY: [1]}
    recs = records(spark, [(None, a), (None, b), (a, None)]).filter("offset = 2")
    store.apply_batch(recs, 1)
    assert index_of(store.index(include_empty=True)) == {KEY: []}
    assert index_of(store.index()) == {}


def test_several_objects_and_links(spark):
    got = run(spark, [(None, obj(1, 915, EV6, 1)), (None, obj(3, 915, EV6, 2)),
                      (None, obj(2, 916, sec(), 1)), (None, obj(4, 916, sec(), 2))])
    assert got == {KEY: [1, 2]}
    assert run(spark, [(None, obj(1, 915, EV6, 1, 2)), (None, obj(2, 916, sec(), 1, 2))]) == {KEY: [1, 2]}


def test_touching_ends_do_not_overlap(spark):
    assert run(spark, [(None, obj(1, 915, EV6, (1, 0.0, 0.5))),
                       (None, obj(2, 916, sec(), (1, 0.5, 1.0)))]) == {}


def test_zero_length_inside_overlaps_and_nan_never(spark):
    assert run(spark, [(None, obj(1, 915, EV6, (1, 0.5, 0.5))), (None, obj(2, 916, sec(), 1))]) == {KEY: [1]}
    assert run(spark, [(None, obj(1, 915, EV6, (1, float("nan"), 0.7))), (None, obj(2, 916, sec(), 1))]) == {}


def test_no_properties_gives_no_key(spark):
    assert run(spark, [(None, obj(1, 915, {}, 1)), (None, obj(2, 916, sec(), 1))]) == {}


def test_one_side_first(spark):
    assert run(spark, [(None, obj(1, 915, EV6, 1))]) == {}
    assert run(spark, [(None, obj(1, 915, EV6, 1)), (None, obj(2, 916, sec(), 1))]) == {KEY: [1]}


def test_add_twice_remove_once_is_gone(spark):
    a = obj(1, 915, EV6, 1)
    live = extent_state(split_rejects(delta_source(records(spark, [(None, a), (None, a), (a, None)])))[0])
    assert live.count() == 0


def test_two_created_versions_both_live(spark):
    v1, v2 = obj(1, 915, EV6, 1), obj(1, 915, EV6, 2)
    got = run(spark, [(None, v1), (None, v2), (None, obj(2, 916, sec(), 1, 2))])
    assert got == {KEY: [1, 2]}


def test_late_lower_offset_cannot_revive(spark):
    a, b = obj(1, 915, EV6, 1), obj(2, 916, sec(), 1)
    recs = records(spark, [(None, b), (a, None), (None, a)])
    # The creation has the highest offset here, so it is live; swap offsets to test the reverse.
    assert index_of(reference_index_of(recs)) == {KEY: [1]}
    swapped = recs.selectExpr("topic", "partition", "case offset when 1 then 2 when 2 then 1 else offset end as offset",
                              "record_key", "value", "record_time")
    assert index_of(reference_index_of(swapped)) == {}


@pytest.mark.parametrize("value,reason", [
    (None, "null_value"), ("", "empty_value"), ("  \t", "empty_value"), ('{"before":null,"aft', "malformed"),
    ('{"before":null,"after":null} x', "malformed"), ("[1]", "malformed"), ('{"after":null}', "missing_field"),
    ('{"before":null,"after":{"object_id":1,"type_id":915,"props":{}}}', "missing_field"),
    ('{"before":null,"after":{"object_id":1,"type_id":915,"props":{"x":"1"},"placements":[]}}', "missing_field"),
    ('{"before":null,"after":null,"extra":1}', None),
    ('{"before":null,"after":{"object_id":1,"type_id":915,"props":{"1":"NaN"},'
     '"placements":[{"link_id":1,"start_pos":NaN,"end_pos":-Infinity}]}}', None),
])
def test_decode_reasons(spark, value, reason):
    from linref.schemas import DELTA_RECORD
    df = spark.createDataFrame([("objects-915", 0, 0, 1, value, None)], DELTA_RECORD)
    assert delta_source(df).first()["reason"] == reason
