"""Table-level jobs: each reads the input tables from ``tables_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls; the work is in ``linref.operators``.
Parameters carry the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import KEY_PARTS, enum_decode as enum_decode_col
from ..functions.keys import key_format as key_format_col
from ..functions.keys import key_order_columns, key_pack as key_pack_col
from ..functions.keys import needs_municipality as needs_municipality_col
from ..operators import cdc, monitor
from ..operators.deltas import changelog_compact as compact_records
from ..operators.deltas import delta_source as decode_source
from ..operators.deltas import split_rejects
from ..operators.extents import (extent_diff as diff_extents, explode_extents as explode,
                                 link_extent_sets as extent_sets, link_join as join_links,
                                 with_props)
from ..operators.lookup import key_range_text, parse_patterns
from ..operators.order import rank_in_order
from ..operators.references import link_references as references_of_links
from ..operators.references import (link_key_sets as key_sets, overlapping_extents,
                                    reference_changes as diff_references,
                                    reference_key as key_of_objects)
from ..schemas import OBJECT
from ..session import apply_job_conf, new_work_dir, stage_table
from ..sources.feeds import read_delta_feed, to_delta_records, write_delta_feed
from ..sources.tables import read_table
from . import history, ingest
from .index import (filter_until, index_pipeline, link_references_of, live_extents_of, write_build)
from .published import published_index

DEFAULT_CUTOFF = "2025-01-01 00:00:00"


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, d, name)


# --- snapshot and event conversion -------------------------------------------------------------

def props_normalize(spark, tables_dir):
    return cdc.props_normalize(_t(spark, tables_dir, "road_objects"))


def placements_normalize(spark, tables_dir):
    return cdc.placements_normalize(_t(spark, tables_dir, "road_objects"))


def snapshot_to_deltas(spark, tables_dir):
    return cdc.snapshot_to_deltas(_t(spark, tables_dir, "road_objects"))


def snapshot_scan(spark, tables_dir, type_id: int = 915, after_id: int | None = None,
                  ids: list[int] | None = None):
    """Distinct snapshot rows of one type; cursor and id filters are pushed to the scan."""
    df = _t(spark, tables_dir, "road_objects").filter(F.col("type_id") == type_id)
    if after_id is not None:
        df = df.filter(F.col("object_id") > F.lit(after_id))
    if ids is not None:
        df = df.filter(F.col("object_id").isin(list(ids)))
    return cdc.distinct_snapshot_rows(df)


def _new_ingest(spark, tables_dir, mode: str, last_processed_id: int | None = None, event_id: int | None = None) -> str:
    """A new ingest folder in which all enabled types start at the given cursors."""
    apply_job_conf(spark)
    out_dir = new_work_dir(spark, "ingest")
    ingest.begin(spark, out_dir, ingest.enabled_types(spark, tables_dir).withColumns({
        "last_processed_id": F.lit(last_processed_id), "event_id": F.lit(event_id)}), mode)
    return out_dir


def snapshot_backfill(spark, tables_dir, after_id: int | None = None):
    """Creation deltas of enabled types from the snapshot, resuming after ``after_id``; feed, quarantine and progress are written."""
    out_dir = _new_ingest(spark, tables_dir, ingest.BACKFILL, last_processed_id=after_id)
    return (ingest.load_snapshot(spark, tables_dir, out_dir).filter(F.col("reason").isNull())
            .select("type_id", "object_id", "version", "after"))


def version_patch(spark, tables_dir):
    return cdc.version_patch(_t(spark, tables_dir, "object_events"))


def events_to_deltas(spark, tables_dir):
    return cdc.events_to_deltas(_t(spark, tables_dir, "object_events")).select(
        "event_id", "object_id", "type_id", "before", "after", "reason")


def event_rejects(spark, tables_dir):
    """Events that give no delta, with the reason, written as a quarantine table."""
    return stage_table(cdc.event_rejects(cdc.events_to_deltas(_t(spark, tables_dir, "object_events"))), "quarantine-events")


def event_scan(spark, tables_dir, type_id: int = 915, after_event: int | None = None):
    """One type's change events, each once, after an optional event cursor."""
    return cdc.event_scan(_t(spark, tables_dir, "object_events"), type_id, after_event).dropDuplicates(["event_id"])


def event_head(spark, tables_dir):
    return cdc.event_head(_t(spark, tables_dir, "object_events"))


def default_event_cursor(spark: SparkSession, tables_dir: str, before: str = DEFAULT_CUTOFF) -> int:
    """The largest event id stamped before ``before`` (0 if none): one scalar aggregate."""
    ev = _t(spark, tables_dir, "object_events")
    return ev.agg(cdc.default_cursor(ev, before).alias("c")).first()["c"]


def event_updates(spark, tables_dir, cursor: int | None = None):
    """Deltas of enabled-type events after ``cursor``; feed, quarantine and progress are written."""
    if cursor is None:
        cursor = default_event_cursor(spark, tables_dir)
    out_dir = _new_ingest(spark, tables_dir, ingest.UPDATES, event_id=cursor)
    return (ingest.load_events(spark, tables_dir, out_dir).filter(F.col("reason").isNull())
            .select("event_id", "type_id", "object_id", "before", "after"))


def backfill_then_updates(spark, tables_dir, head: int | None = None):
    """Snapshot deltas first (seq 0), then event deltas after the head (seq = event id), loaded as one resumable ingest."""
    if head is None:
        head = default_event_cursor(spark, tables_dir)
    out_dir = _new_ingest(spark, tables_dir, ingest.BACKFILL, event_id=head)
    snap = ingest.load_snapshot(spark, tables_dir, out_dir).select(
        "type_id", "object_id", F.lit(0).cast("long").alias("seq"), F.lit(None).cast(OBJECT).alias("before"), "after", "reason")
    upd = ingest.load_events(spark, tables_dir, out_dir).select(
        "type_id", "object_id", F.col("event_id").alias("seq"), "before", "after", "reason")
    return snap.unionByName(upd).filter(F.col("reason").isNull()).drop("reason")


def delta_sink(spark, tables_dir):
    """The produced deltas as JSON records keyed by object id, written as one folder per type's topic."""
    records = to_delta_records(backfill_then_updates(spark, tables_dir), _t(spark, tables_dir, "feed_types"))
    path = new_work_dir(spark, "delta-feed")
    write_delta_feed(records, path)
    return read_delta_feed(spark, path).select(*records.columns)


def reject_summary(spark, tables_dir):
    """Rejected snapshot rows, events and delta records per source, type and reason."""
    snap = (cdc.snapshot_to_deltas(_t(spark, tables_dir, "road_objects"))
            .filter(F.col("reason").isNotNull())
            .select(F.lit("snapshot").alias("source"), "type_id", "reason"))
    ev = (cdc.event_rejects(cdc.events_to_deltas(_t(spark, tables_dir, "object_events")))
          .select(F.lit("events").alias("source"), "type_id", "reason"))
    topics = _t(spark, tables_dir, "feed_types").select("topic", "type_id")
    _, bad = split_rejects(decode_source(_t(spark, tables_dir, "delta_records")))
    dl = (bad.join(F.broadcast(topics), "topic", "left")
          .select(F.lit("deltas").alias("source"), "type_id", "reason"))
    return (snap.unionByName(ev).unionByName(dl)
            .groupBy("source", "type_id", "reason").agg(F.count(F.lit(1)).alias("rejects")))


# --- delta feed ---------------------------------------------------------------------------------

def delta_source(spark, tables_dir):
    """Every record decoded once; those that cannot be decoded are also written to a quarantine table."""
    decoded = stage_table(decode_source(_t(spark, tables_dir, "delta_records")).select(
        "topic", "partition", "offset", "record_key", "reason", "before", "after"), "decoded")
    stage_table(split_rejects(decoded)[1], "quarantine-records")
    return decoded


def changelog_compact(spark, tables_dir):
    return compact_records(_t(spark, tables_dir, "delta_records"))


def explode_extents(spark, tables_dir):
    good, _ = split_rejects(decode_source(_t(spark, tables_dir, "delta_records")))
    return explode(good)


def extent_diff(spark, tables_dir):
    good, _ = split_rejects(decode_source(_t(spark, tables_dir, "delta_records")))
    return diff_extents(good).select("topic", "partition", "offset", "removed", "link_id", "type_id",
                                     "object_id", "placement_index", "start_pos", "end_pos", "props")


def extent_state(spark, tables_dir):
    return with_props(live_extents_of(_t(spark, tables_dir, "delta_records")))


def reference_key(spark, tables_dir):
    return key_of_objects(decode_source(_t(spark, tables_dir, "delta_records")))


def link_extent_sets(spark, tables_dir):
    return extent_sets(live_extents_of(_t(spark, tables_dir, "delta_records")))


def link_join(spark, tables_dir):
    return join_links(live_extents_of(_t(spark, tables_dir, "delta_records")))


def overlap_join(spark, tables_dir):
    return overlapping_extents(live_extents_of(_t(spark, tables_dir, "delta_records")))


def link_references(spark, tables_dir):
    """The references of each link; overlapping pairs that give none are written to a quarantine table."""
    references, rejected = references_of_links(live_extents_of(_t(spark, tables_dir, "delta_records")), stage=True)
    stage_table(rejected, "quarantine-pairs")
    return references


def link_key_sets(spark, tables_dir):
    return key_sets(link_references_of(_t(spark, tables_dir, "delta_records")))


# --- the index ----------------------------------------------------------------------------------

def reference_index_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the whole delta feed, with the extent state staged in the work folder."""
    return index_pipeline(_t(spark, tables_dir, "delta_records"), stage=True).index


def build_reference_index(spark, tables_dir):
    """Every live road reference with its ascending links, in key order.

    The index is written range-partitioned and sorted in key order, the records and pairs that give no
    reference to quarantine tables beside it.
    """
    path = new_work_dir(spark, "index")
    write_build(index_pipeline(_t(spark, tables_dir, "delta_records"), stage=True, stage_decoded=True), path)
    return spark.read.parquet(f"{path}/index").orderBy(*key_order_columns())


def index_as_of(spark, tables_dir, t: str = DEFAULT_CUTOFF):
    recs = filter_until(_t(spark, tables_dir, "delta_records"), t)
    return index_pipeline(recs, stage=True).index


def key_sort(spark, tables_dir):
    """Each reference's place in key order; the whole index, links included, is written in that order."""
    return rank_in_order(reference_index_table(spark, tables_dir), key_order_columns()).select("reference", "position")


def key_pack(spark, tables_dir):
    idx = reference_index_table(spark, tables_dir)
    return idx.select("reference", key_pack_col().alias("packed"))


def needs_municipality(spark, tables_dir):
    idx = reference_index_table(spark, tables_dir)
    return idx.select("reference", "category", needs_municipality_col(F.col("category")).alias("needs_municipality"))


def range_scan(spark, tables_dir, lo: str = "EV6 S0D0", hi: str = "EV7 S0D0", inclusive: bool = False):
    """Entries of the published index between two keys; only files that can hold them are opened."""
    apply_job_conf(spark)
    return published_index(spark, tables_dir).range_scan(lo, hi, inclusive)


def prefix_lookup(spark, tables_dir):
    """Answer all lookup patterns from the published index."""
    return published_index(spark, tables_dir).prefix_lookup(_t(spark, tables_dir, "lookup_patterns"))


def prefix_lookup_inclusive(spark, tables_dir):
    return published_index(spark, tables_dir).prefix_lookup(_t(spark, tables_dir, "lookup_patterns"), inclusive=True)


def reference_changes(spark, tables_dir, t1: str = DEFAULT_CUTOFF, t2: str = "2025-07-01 00:00:00"):
    recs = _t(spark, tables_dir, "delta_records")
    return diff_references(link_references_of(filter_until(recs, t1)),
                           link_references_of(filter_until(recs, t2)))


def reference_index(spark, tables_dir):
    return history.daily_reference_index(_t(spark, tables_dir, "delta_records"))


# --- patterns and keys --------------------------------------------------------------------------

def key_parse(spark, tables_dir):
    return parse_patterns(_t(spark, tables_dir, "lookup_patterns")).select(
        "pattern_id", "valid", *KEY_PARTS)


def key_parse_strict(spark, tables_dir):
    return parse_patterns(_t(spark, tables_dir, "lookup_patterns"), strict=True).select(
        "pattern_id", "valid", *KEY_PARTS)


def key_format(spark, tables_dir):
    p = parse_patterns(_t(spark, tables_dir, "lookup_patterns"))
    return p.filter(F.col("valid") & F.col("subsection").isNotNull()).select(
        "pattern_id", key_format_col().alias("reference"))


def key_range(spark, tables_dir):
    return key_range_text(parse_patterns(_t(spark, tables_dir, "lookup_patterns")))


def enum_decode(spark, tables_dir):
    """Distinct category / phase property values of the snapshot and their letters."""
    objs = _t(spark, tables_dir, "road_objects").select(F.explode("props").alias("k", "v"))
    vals = (objs.select(F.col("k").try_cast("int").alias("property_id"), F.col("v.value").alias("value"))
            .filter(F.col("property_id").isin(11276, 11278)).distinct())
    return vals.select("property_id", "value", enum_decode_col(F.col("value"), F.col("property_id")).alias("letter"))


# --- monitoring ---------------------------------------------------------------------------------

def topic_end_offsets(spark, tables_dir):
    return monitor.topic_end_offsets(_t(spark, tables_dir, "delta_records"))


def committed_offsets(spark, tables_dir):
    return monitor.committed_offsets(_t(spark, tables_dir, "consumer_commits"))


def consumer_lag(spark, tables_dir):
    return monitor.consumer_lag(_t(spark, tables_dir, "consumer_commits"),
                                _t(spark, tables_dir, "delta_records"), _t(spark, tables_dir, "feed_types"))


def consumer_lag_summary(spark, tables_dir):
    return monitor.consumer_lag_summary(consumer_lag(spark, tables_dir))


def ingest_status(spark, tables_dir):
    return monitor.ingest_status(_t(spark, tables_dir, "feed_types"), _t(spark, tables_dir, "ingest_log"))
