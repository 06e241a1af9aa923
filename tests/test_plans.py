"""Plan shape of the batch jobs: no cartesian products, no Python UDFs, scans pruned."""

from __future__ import annotations

import pytest

from linref.plans import jobs

BATCH = ["build_reference_index", "prefix_lookup", "link_references", "overlap_join", "reference_index",
         "events_to_deltas", "snapshot_to_deltas", "delta_source", "extent_state", "topic_end_offsets"]


@pytest.mark.parametrize("name", BATCH)
def test_no_cartesian_or_python(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_offsets_scan_reads_three_columns(spark, small):
    plan = jobs.topic_end_offsets(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


@pytest.mark.parametrize("name", ["link_key_sets", "reference_changes"])
def test_key_parts_are_read_once(spark, small, name):
    """The overlap join reads its sides several times; the key parts are written before it."""
    assert "map_from_entries" not in getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()


def test_key_parts_of_the_daily_index_are_read_once(spark, small):
    assert "map_from_entries" not in jobs.reference_index(spark, small)._jdf.queryExecution().executedPlan().toString()
