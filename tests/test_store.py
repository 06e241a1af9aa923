"""The index store on small made-up feeds: a batch writes only the parts that it touches, and every version stays readable."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import EV6, index_of, obj, records, sec
from linref.plans.index import index_pipeline, write_build
from linref.plans.store import IndexStore
from linref.session import new_work_dir

KEY = "EV6 S1D1"
LINKS = list(range(1, 41))


def test_a_small_batch_leaves_other_parts_in_place(spark):
    system, section = obj(1, 915, EV6, *LINKS), obj(2, 916, sec(), *LINKS)
    other = obj(3, 916, sec(), 7)
    store = IndexStore(spark, new_work_dir(spark, "parts"), parts=8)
    feed = records(spark, [(None, system), (None, section), (section, None), (None, other)])
    store.apply_batch(feed.filter("offset < 2"), 0)
    first = store.layout(0)
    assert set(first["extents"]) == set(first["refs"]) == set(range(8)) and len(first["index"]) == 1

    # A record on link 7 alone, which has the reference already: one part of the extents is written, nothing else.
    changes = store.apply_batch(feed.filter("offset = 3"), 1)
    second = store.layout(1)
    assert changes.count() == 0
    assert sorted(second["extents"].values()) == [0] * 7 + [1]
    assert second["refs"] == first["refs"] and second["index"] == first["index"]

    # The long section goes; only link 7 keeps the reference, and emptied parts have no folder.
    store.apply_batch(feed.filter("offset = 2"), 2)
    assert index_of(store.index()) == {KEY: [7]}
    assert [r["link_id"] for r in store.read("refs").collect()] == [7]
    assert len(store.layout(2)["refs"]) == 1
    assert index_of(store.index(0)) == index_of(store.index(1)) == {KEY: LINKS}
    assert store.all_changes().groupBy("v", "removed").count().orderBy("v").collect() == [(0, False, 40), (2, True, 39)]

    # Another object opens the store with its own default, and the number of parts stays.
    again = IndexStore(spark, store.root, parts=3)
    again.apply_batch(feed.filter("offset = 3"), 3)
    assert again.layout(3)["parts"] == 8 and index_of(again.index()) == {KEY: [7]}


def test_a_stopped_batch_is_written_anew(spark):
    system, section = obj(1, 915, EV6, 1, 2), obj(2, 916, sec(), 1, 2)
    store = IndexStore(spark, new_work_dir(spark, "stopped"), parts=4)
    feed = records(spark, [(None, system), (None, section), (section, obj(2, 916, sec(), 1))])
    store.apply_batch(feed.filter("offset < 2"), 0)
    commit = store._commit

    def stop(version, info):
        raise RuntimeError("stopped before the commit")

    store._commit = stop
    try:
        store.apply_batch(feed.filter("offset = 2"), 1)
    except RuntimeError:
        pass
    assert store.committed() == [0] and index_of(store.index()) == {KEY: [1, 2]}
    store._commit = commit
    for _ in range(2):  # the second run finds the batch committed
        assert [(r["link_id"], r["removed"]) for r in store.apply_batch(feed.filter("offset = 2"), 1).collect()] == [(2, True)]
    assert store.committed() == [0, 1] and index_of(store.index()) == {KEY: [1]}


def test_a_feed_is_decoded_once(spark):
    """References, quarantine and index come from one reading of the records."""
    feed = records(spark, [(None, obj(1, 915, EV6, 1, 2)), (None, obj(2, 916, sec(), 1, 2)), (None, obj(3, 916, sec(), 3))])

    def counted():
        reads = spark.sparkContext.accumulator(0)

        def seen(value):
            reads.add(1)
            return value
        return feed.withColumn("value", F.udf(seen, "string").asNondeterministic()("value")), reads

    found, reads = counted()
    IndexStore(spark, new_work_dir(spark, "once")).apply_batch(found, 0)
    assert reads.value == 3
    found, reads = counted()
    write_build(index_pipeline(found, stage=True, stage_decoded=True), new_work_dir(spark, "once"))
    assert reads.value == 3


def test_a_batch_keeps_its_extents_and_rejects_only(spark):
    """One pass over the records leaves what the later steps need, not a decoded copy of the whole feed."""
    feed = records(spark, [(None, obj(1, 915, EV6, 1)), (None, obj(2, 916, sec(), 1)), (None, obj(3, 915, EV6, 2)), (None, obj(4, 105, {}, 5))])
    # The cut-short record is made up for this test.
    feed = feed.withColumn("value", F.when(F.col("offset") == 2, "{").otherwise(F.col("value")))
    store = IndexStore(spark, new_work_dir(spark, "batch"))
    store.apply_batch(feed.unionByName(feed), 0)
    written = {s.getPath().getName() for s in store._fs.listStatus(store._p("v=0"))}
    assert written == {"batch", "quarantine", "extents", "refs", "index", "changes"}
    rejected = spark.read.parquet(store.table_path("quarantine", 0)).collect()
    assert [(r["topic"], r["offset"], r["record_key"], r["reason"]) for r in rejected] == [("objects-915", 2, 3, "malformed")]
    assert index_of(store.index()) == {KEY: [1]} and store.live_extents().count() == 2
