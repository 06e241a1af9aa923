"""Ranks in key order, range scans with negative parts, the overlap join of busy links, and the record replay."""

from __future__ import annotations

import math
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from linref.functions.keys import CATEGORY_ORDER, KEY_PARTS, PHASE_ORDER
from linref.operators.order import rank_in_order
from linref.operators.references import link_references, overlap_join, widest_extents
from linref.plans import jobs


def test_ranks_equal_a_plain_sort(spark):
    rows = spark.range(40_000).select((F.col("id") * 7919 % 40_009).alias("v"))
    ranked = [r["position"] for r in rank_in_order(rows, [F.col("v")], partitions=8).orderBy("v").collect()]
    assert ranked == list(range(1, 40_001))


def test_key_sort_orders_the_index(spark, data_root):
    found = jobs.key_sort(spark, os.path.join(data_root, "sf0.01")).orderBy("position").collect()
    index = jobs.build_reference_index(spark, os.path.join(data_root, "sf0.01")).collect()
    order = sorted(index, key=lambda r: (CATEGORY_ORDER.index(r["category"]), PHASE_ORDER.index(r["phase"]), *[r[p] for p in KEY_PARTS[2:]]))
    assert [(r["reference"], r["position"]) for r in found] == [(r["reference"], i) for i, r in enumerate(order, 1)]


@given(st.lists(st.tuples(st.sampled_from([915, 916]), st.integers(0, 1), *[st.sampled_from([0.0, 0.2, 0.5, 0.7, 1.0, math.nan])] * 2), min_size=30, max_size=40))
@settings(max_examples=5, deadline=None, derandomize=True)
def test_references_equal_all_pairs_of_extents_compared(spark, extents):
    """Nested, equal, reversed, zero-length and NaN extents with few different keys on one link."""
    rows = [(1, t, i, 0, a, b, [(11276, "19024"), (11277, str(k)), (11278, "19032")] if t == 915 else [(11281, str(k)), (11284, "1")])
            for i, (t, k, a, b) in enumerate(extents)]
    live = spark.createDataFrame(rows, "link_id long, type_id int, object_id long, placement_index int, start_pos double, end_pos double, "
                                       "props_key array<struct<key:int,value:string>>")
    found = {(r["road_number"], r["section"]) for r in link_references(live)[0].collect()}
    assert found == {(k, m) for t, k, a, b in extents for u, m, c, d in extents if (t, u) == (915, 916) and a < d and c < b}


def test_equal_keys_on_a_busy_link_are_joined_once(spark):
    same = spark.range(5000).selectExpr("1L as link_id", "7 as section", "id / 1e4 as start_pos", "1 - id / 1e4 as end_pos")
    assert [tuple(r) for r in widest_extents(same, ["section"]).collect()] == [(1, 7, 0.0, 1.0)]


def test_busy_link_is_split_and_keeps_all_pairs(spark):
    left = spark.range(300).selectExpr("1L as link_id", "id", "0D as start_pos", "1D as end_pos")
    right = left.unionByName(left.limit(2).withColumn("link_id", F.lit(2).cast("long")))
    pairs = overlap_join(left, right, tile_pairs=1000)
    assert pairs.count() == 90_000 == pairs.select("l_id", "r_id").distinct().count()


@pytest.mark.parametrize("tile_pairs", [1 << 16, 1000, 10])
def test_overlaps_equal_all_pairs_compared(spark, tile_pairs):
    """Ordinary, zero-length, reversed, unbounded and NaN intervals, many of them at the middle of the link."""
    draw, nan, inf = random.Random(tile_pairs), float("nan"), float("inf")

    def side(n):
        starts = [draw.choice([draw.random(), 0.5, 0.25, -inf if i % 9 == 0 else 0.7]) for i in range(n)]
        return [(draw.choice([1, 1, 2]), i, a, draw.choice([a, a + 0.01, 1.0, 0.5, draw.random(), -0.5, nan, inf])) for i, a in enumerate(starts)]

    left, right = side(150), side(90)
    schema = "link_id bigint, id bigint, start_pos double, end_pos double"
    found = overlap_join(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), tile_pairs=tile_pairs)
    assert sorted(tuple(r) for r in found.select("link_id", "l_id", "r_id").collect()) == sorted(
        (a[0], a[1], b[1]) for a in left for b in right if a[0] == b[0] and a[2] < b[3] and b[2] < a[3])


def test_disjoint_intervals_on_one_link_rarely_meet(spark):
    n = 100_000
    left = spark.range(n).select(F.lit(1).cast("bigint").alias("link_id"), "id", (F.col("id") / n).alias("start_pos"), ((F.col("id") + 1) / n).alias("end_pos"))
    right = left.withColumn("start_pos", F.col("start_pos") + 0.4 / n).withColumn("end_pos", F.col("end_pos") - 0.4 / n)
    pairs = overlap_join(left, right)  # 10 billion pairs if all were compared
    assert pairs.count() == n == pairs.where("l_id = r_id").count()
