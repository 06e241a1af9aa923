"""The index over time: which keys existed at the end of any day, from extent live intervals.

Rebuilding the index once per day would replay the feed hundreds of times. Instead each extent
gets the day intervals during which it was live (its state at the end of day D is decided by its
highest-offset change recorded up to D); a road-system / section pair supports its key exactly
on the intersection of the two extents' intervals, so a key existed at the end of some day iff
one supporting pair has a non-empty intersection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import KEY_PARTS, key_format
from ..operators.deltas import delta_source
from ..operators.extents import IDENTITY, extent_diff
from ..operators.references import build_index, extents_with_key_parts, overlap_join
from ..schemas import ROAD_SYSTEM_TYPE, SECTION_TYPE
from ..session import stage_table


def extent_live_intervals(records: DataFrame) -> DataFrame:
    """Per extent identity, each maximal run of days during which it is live at day's end:
    ``live_from`` (first day) and ``live_to`` (first day it is no longer live; null = still live).

    Windows are per extent identity and hold one row per day on which it changed.
    """
    diff = (extent_diff(delta_source(records), keys=["topic", "partition", "offset", "record_time"], with_props_key=True)
            .filter(F.col("type_id").isin(ROAD_SYSTEM_TYPE, SECTION_TYPE)))
    code = F.col("offset") * 2 + F.when(F.col("removed"), 0).otherwise(1)
    daily = (diff.withColumn("day", F.to_date("record_time"))
             .groupBy(*IDENTITY, "day").agg(F.max(code).alias("_c")))
    w = Window.partitionBy(*IDENTITY).orderBy("day")
    state = (daily.withColumn("_best", F.max("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("live", F.col("_best") % 2 == 1)
             .withColumn("_prev", F.lag("live").over(w)))
    changes = state.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("live")))
    w2 = Window.partitionBy(*IDENTITY).orderBy("day")
    return (changes.withColumn("live_to", F.lead("day").over(w2))
            .filter(F.col("live"))
            .select(*IDENTITY, F.col("day").alias("live_from"), "live_to"))


def daily_reference_index(records: DataFrame) -> DataFrame:
    """Every key that existed at the end of some day, with its links over the whole feed;
    keys whose links are all gone stay with an empty list and a count of 0."""
    pairs = _interval_pairs(stage_table(extent_live_intervals(records), "live-intervals"))
    # Spans are [from, to) in days, a null end is open; ``least`` skips nulls.
    end = F.coalesce(F.least("l_to", "r_to"), F.lit("9999-12-31").cast("date"))
    ever = pairs.filter(F.greatest("l_from", "r_from") < end).select(*KEY_PARTS).distinct()
    final_refs = (pairs.filter(F.col("l_to").isNull() & F.col("r_to").isNull())
                  .select("link_id", *KEY_PARTS).distinct())
    final = build_index(final_refs)
    j = ever.join(final.select(*KEY_PARTS, "link_ids"), KEY_PARTS, "left")
    links = F.coalesce("link_ids", F.array().cast("array<bigint>"))
    return j.select(key_format().alias("reference"), *KEY_PARTS, links.alias("link_ids"),
                    F.size(links).alias("link_count"))


def _interval_pairs(intervals: DataFrame) -> DataFrame:
    """Overlapping road-system / section interval rows with valid keys, carrying both day spans."""
    keep = F.col("k_problem").isNull()
    base = ["link_id", "start_pos", "end_pos", "live_from", "live_to"]
    sys_ = (extents_with_key_parts(intervals, ROAD_SYSTEM_TYPE).filter(keep)
            .select(*base, F.col("k_category").alias("category"), F.col("k_phase").alias("phase"),
                    F.col("k_road_number").alias("road_number")))
    sec_ = (extents_with_key_parts(intervals, SECTION_TYPE).filter(keep)
            .select(*base, F.col("k_section").alias("section"), F.col("k_subsection").alias("subsection")))
    # Written first, because the overlap join reads each side several times; extents that differ in nothing else give the same pairs.
    p = overlap_join(stage_table(sys_.distinct(), "keyed-systems"), stage_table(sec_.distinct(), "keyed-sections"))
    return p.select("link_id", F.col("l_category").alias("category"), F.col("l_phase").alias("phase"),
                    F.col("l_road_number").alias("road_number"), F.col("r_section").alias("section"),
                    F.col("r_subsection").alias("subsection"),
                    F.col("l_live_from").alias("l_from"), F.col("l_live_to").alias("l_to"),
                    F.col("r_live_from").alias("r_from"), F.col("r_live_to").alias("r_to"))
