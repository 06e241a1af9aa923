"""Checks of the reference index against its sources, and the whole way from the register to the index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import KEY_PARTS, key_order_columns
from ..operators import cdc
from ..operators.deltas import delta_source
from ..operators.extents import IDENTITY, extent_diff, fold_extents, live_extents
from ..operators.references import (NOT_INTEGER, build_index, first_bad_part, link_references, overlap_join,
                                    reference_changes)
from ..schemas import OBJECT, ROAD_SYSTEM_TYPE, SECTION_TYPE
from ..session import apply_job_conf, new_work_dir, stage_table
from ..sources.feeds import to_delta_records, write_delta_feed
from ..sources.tables import read_table
from .index import live_extents_of, write_index
from .jobs import default_event_cursor


def rejected_pairs(live: DataFrame) -> DataFrame:
    """Overlapping road-system and section extents that give no reference, with the first bad key part.

    Pairs with two good sides, by far the most, are never formed: the bad systems meet all sections, and
    the good systems meet only the bad sections.
    """
    def side(type_id: int) -> DataFrame:
        props = F.map_from_entries("props_key")
        return live.filter(F.col("type_id") == type_id).select(
            "link_id", "object_id", "placement_index", "start_pos", "end_pos", first_bad_part(props, type_id).alias("bad"))

    systems, sections = side(ROAD_SYSTEM_TYPE), side(SECTION_TYPE)
    pairs = overlap_join(systems.filter("bad is not null"), sections).unionByName(
        overlap_join(systems.filter("bad is null"), sections.filter("bad is not null")))
    bad = F.coalesce("l_bad", "r_bad")
    return pairs.select(
        "link_id", F.col("l_object_id").alias("system_object_id"), F.col("l_placement_index").alias("system_index"),
        F.col("r_object_id").alias("section_object_id"), F.col("r_placement_index").alias("section_index"),
        bad["property_id"].alias("property_id"), bad["value"].alias("value"), bad["problem"].alias("problem"))


def key_pair_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overlapping pair without a road reference and the key property at fault.

    Pairs whose property is no integer are also written to a quarantine table.
    """
    apply_job_conf(spark)
    found = stage_table(rejected_pairs(live_extents_of(read_table(spark, tables_dir, "delta_records"))), "pair-rejects")
    stage_table(found.filter(F.col("problem") == NOT_INTEGER), "quarantine-pairs")
    return found


def current_extents(decoded: DataFrame) -> DataFrame:
    """The extents of each object's newest image; an object whose last delta removes it has none."""
    owner = F.coalesce(F.col("after.object_id"), F.col("before.object_id"))
    newest = (decoded.filter(F.col("reason").isNull()).groupBy(owner.alias("owner"))
              .agg(F.max("offset").alias("offset"), F.max_by(F.struct("after"), "offset").alias("last")))
    images = newest.select("offset", F.lit(None).cast(OBJECT).alias("before"), F.col("last.after").alias("after"))
    return extent_diff(images, ["offset"], with_props_key=True).select(*IDENTITY)


def index_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References on links that only outdated object images support (stale), and those the index lacks (missing)."""
    apply_job_conf(spark)
    decoded = stage_table(delta_source(read_table(spark, tables_dir, "delta_records")), "decoded")
    folded = live_extents(fold_extents(extent_diff(decoded, with_props_key=True)))
    indexed, _ = link_references(stage_table(folded, "extent-state"))
    expected, _ = link_references(stage_table(current_extents(decoded), "current-extents"))
    problem: Column = F.when(F.col("removed"), F.lit("stale")).otherwise(F.lit("missing"))
    return reference_changes(indexed, expected).select("link_id", "reference", *KEY_PARTS, problem.alias("problem"))


def register_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The road-reference index from the register's snapshot and its change events, in one job.

    Snapshot rows come first, then the events after the event cursor in order of event id. One folder holds what the
    job writes: the delta feed by type, rejected objects and events, rejected extent pairs, and the index
    in key order.
    """
    apply_job_conf(spark)
    types = read_table(spark, tables_dir, "feed_types")
    enabled = types.filter("enabled").select("type_id")
    objects = read_table(spark, tables_dir, "road_objects").join(enabled, "type_id", "left_semi")
    events = read_table(spark, tables_dir, "object_events").filter(
        F.col("event_id") > default_event_cursor(spark, tables_dir)).join(enabled, "type_id", "left_semi")
    created = cdc.snapshot_to_deltas(objects).select(
        "type_id", "object_id", F.lit(0).cast("bigint").alias("seq"), F.lit(None).cast(OBJECT).alias("before"), "after", "reason")
    changed = cdc.events_to_deltas(events).select("type_id", "object_id", F.col("event_id").alias("seq"), "before", "after", "reason")
    deltas = stage_table(created.unionByName(changed), "register-deltas")

    path = new_work_dir(spark, "register-index")
    good = deltas.filter("reason is null")
    write_delta_feed(to_delta_records(good, types), f"{path}/feed")
    deltas.filter("reason is not null").select("type_id", "object_id", "seq", "reason").write.parquet(f"{path}/quarantine/deltas")
    diff = extent_diff(good.withColumnRenamed("seq", "offset"), ["offset"], with_props_key=True)
    references, pairs = link_references(stage_table(live_extents(fold_extents(diff)), "extent-state"), stage=True)
    pairs.write.parquet(f"{path}/quarantine/pairs")
    write_index(build_index(references), f"{path}/index")
    return spark.read.parquet(f"{path}/index").orderBy(*key_order_columns())
