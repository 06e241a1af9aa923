"""Change-data capture: snapshot objects and change events to before/after object deltas.

Property maps arrive as ``map<string, struct<kind, value>>`` and placements as a tagged union.
Only integer, enum and text properties and line placements can be indexed; anything else rejects
the object or event with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_int32
from ..schemas import PLACE

SUPPORTED_PROPERTY_KINDS = ["integer", "enum", "text"]

MISSING_PROPERTIES = "missing_properties"
UNSUPPORTED_PROPERTY = "unsupported_property"
MISSING_PLACEMENT = "missing_placement"
UNSUPPORTED_PLACEMENT = "unsupported_placement"
IMPORTED = "imported"
UNKNOWN_KIND = "unknown_kind"
MISSING_VERSION = "missing_version"
MISSING_ORIGINAL = "missing_original"
UNSUPPORTED_PLACEMENT_CHANGE = "unsupported_placement_change"


# ---------------------------------------------------------------------------------------------
# Column functions
# ---------------------------------------------------------------------------------------------

def props_supported(props: Column) -> Column:
    """True when every entry's kind is integer, enum or text (true for an empty map)."""
    return F.forall(F.map_values(props),
                    lambda e: F.coalesce(e["kind"].isin(*SUPPORTED_PROPERTY_KINDS), F.lit(False)))


def props_to_text(props: Column) -> Column:
    """map<string, struct<kind, value>> -> map<int, string>: integer ids, value text unchanged."""
    return F.transform_values(F.transform_keys(props, lambda k, v: parse_int32(k)),
                              lambda k, v: v["value"])


def props_reason(props: Column) -> Column:
    """Reason a snapshot property map cannot be used, or null."""
    return (F.when(props.isNull(), F.lit(MISSING_PROPERTIES))
            .when(~props_supported(props), F.lit(UNSUPPORTED_PROPERTY)))


def lines_to_placements(placement: Column) -> Column:
    """The (link_id, start_pos, end_pos) of each line in order; lanes, direction, side dropped."""
    return F.transform(F.coalesce(placement["lines"], F.array()),
                       lambda ln: F.struct(ln["link_id"].alias("link_id"),
                                           ln["start_pos"].alias("start_pos"),
                                           ln["end_pos"].alias("end_pos")))


def placement_reason(placement: Column, null_is_empty: bool = False) -> Column:
    """Reason a placement cannot be used, or null. A snapshot needs a placement; inside an
    event version a null placement means no placements."""
    kind_ok = F.coalesce(placement["kind"] == "lines", F.lit(False))
    r = F.when(~kind_ok, F.lit(UNSUPPORTED_PLACEMENT))
    if null_is_empty:
        return F.when(placement.isNotNull(), r)
    return F.when(placement.isNull(), F.lit(MISSING_PLACEMENT)).otherwise(r)


def version_reason(version: Column) -> Column:
    """Reason an event version cannot be converted: unsupported property or placement kind."""
    props = version["props"]
    return F.coalesce(F.when(props.isNotNull() & ~props_supported(props), F.lit(UNSUPPORTED_PROPERTY)),
                      placement_reason(version["placement"], null_is_empty=True))


def version_object(version: Column, object_id: Column, type_id: Column) -> Column:
    """An event version as a delta object (a null property map gives an empty map)."""
    return F.struct(object_id.alias("object_id"), type_id.alias("type_id"),
                    props_to_text(F.coalesce(version["props"], F.create_map().cast(
                        "map<string,struct<kind:string,value:string>>"))).alias("props"),
                    lines_to_placements(version["placement"]).alias("placements"))


# ---------------------------------------------------------------------------------------------
# Snapshot
# ---------------------------------------------------------------------------------------------

def distinct_snapshot_rows(objects: DataFrame) -> DataFrame:
    """Exact repeats of snapshot rows collapse to one; differing rows of one object all stay.

    Spark cannot compare map columns, so rows are compared with the property map as its sorted
    entries (equal maps in another entry order count as equal) and the map is rebuilt from them.
    A plain ``distinct``: a hash aggregate without buffers, combined map-side.
    """
    cols = objects.columns
    keyed = objects.select(*[c for c in cols if c != "props"],
                           F.array_sort(F.map_entries("props")).alias("_pk"))
    return (keyed.distinct()
            .withColumn("props", F.when(F.col("_pk").isNotNull(), F.map_from_entries("_pk")))
            .select(*cols))


def props_normalize(objects: DataFrame) -> DataFrame:
    """Per snapshot row: integer-keyed text property map, or a reason (row order kept)."""
    reason = props_reason(F.col("props"))
    return objects.select("object_id", "version",
                          F.when(reason.isNull(), props_to_text(F.col("props"))).alias("props"),
                          reason.alias("reason"))


def placements_normalize(objects: DataFrame) -> DataFrame:
    """Per snapshot row: ordered (link, start, end) intervals, or a reason."""
    reason = placement_reason(F.col("placement"))
    return objects.select("object_id", "version",
                          F.when(reason.isNull(), lines_to_placements(F.col("placement"))).alias("placements"),
                          reason.alias("reason"))


def snapshot_to_deltas(objects: DataFrame, distinct: bool = True) -> DataFrame:
    """Each distinct snapshot row as a creation delta's ``after`` object, or a reason.

    Columns: object_id, type_id, version, after, reason.
    """
    rows = distinct_snapshot_rows(objects) if distinct else objects
    reason = F.coalesce(props_reason(F.col("props")), placement_reason(F.col("placement")))
    after = F.struct(F.col("object_id").alias("object_id"), F.col("type_id").alias("type_id"),
                     props_to_text(F.col("props")).alias("props"),
                     lines_to_placements(F.col("placement")).alias("placements"))
    return (rows.withColumn("reason", reason)
            .select("object_id", "type_id", "version",
                    F.when(F.col("reason").isNull(), after).alias("after"), "reason"))


# ---------------------------------------------------------------------------------------------
# Events
# ---------------------------------------------------------------------------------------------

def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id: redelivered copies carry the same id and content."""
    return events.dropDuplicates(["event_id"])


def patch_reason(data: Column) -> Column:
    """Placement edits other than replace / remove cannot be applied."""
    kind = data["placement_change"]["kind"]
    return F.when(data["placement_change"].isNotNull()
                  & ~F.coalesce(kind.isin("replaced", "removed"), F.lit(False)),
                  F.lit(UNSUPPORTED_PLACEMENT_CHANGE))


def patched_version(data: Column) -> Column:
    """The original version with the event's edits applied.

    Properties merge entry by entry (a change wins, nothing is deleted, a null change keeps
    the original); validity falls back to the original's; the placement is kept, replaced
    (possibly by null) or removed; the version id is the event's.
    """
    orig = data["original"]
    empty = F.create_map().cast("map<string,struct<kind:string,value:string>>")
    o_props, changes = orig["props"], data["prop_changes"]
    merged = F.when(changes.isNull(), o_props).otherwise(
        F.map_zip_with(F.coalesce(o_props, empty), changes, lambda k, v1, v2: F.coalesce(v2, v1)))
    pc = data["placement_change"]
    placement = (F.when(pc.isNull(), orig["placement"])
                 .when(pc["kind"] == "replaced", pc["placement"])
                 .when(pc["kind"] == "removed", F.lit(None).cast(PLACE)))
    return F.struct(data["version_id"].alias("version_id"),
                    F.coalesce(data["validity"], orig["validity"]).alias("validity"),
                    merged.alias("props"), placement.alias("placement"))


def version_patch(events: DataFrame) -> DataFrame:
    """Per distinct changed event with an original: the patched version, or a reason."""
    ev = distinct_events(events).filter((F.col("data.kind") == "changed") & F.col("data.original").isNotNull())
    reason = patch_reason(F.col("data"))
    return (ev.withColumn("reason", reason)
            .withColumn("v", patched_version(F.col("data")))
            .select("event_id", "object_id",
                    *[F.when(F.col("reason").isNull(), F.col("v")[c]).alias(c)
                      for c in ["version_id", "validity", "props", "placement"]],
                    "reason"))


def events_to_deltas(events: DataFrame, distinct: bool = True) -> DataFrame:
    """Each distinct event as a before/after delta, or a reason.

    created: (null, version); changed: (original, patched original); removed: (original, null).
    Columns: event_id, object_id, type_id, before, after, reason (plus event_kind, event_time).
    """
    ev = distinct_events(events) if distinct else events
    d = F.col("data")
    kind = d["kind"]
    orig, ver = d["original"], d["version"]
    is_created, is_changed, is_removed = kind == "created", kind == "changed", kind == "removed"
    staged = (ev.withColumn("_patched", F.when(is_changed, patched_version(d)))
              .withColumn("_new", F.when(is_created, ver).when(is_changed, F.col("_patched"))))
    new = F.col("_new")
    reason = (F.when(kind == "imported", F.lit(IMPORTED))
              .when(~F.coalesce(is_created | is_changed | is_removed, F.lit(False)), F.lit(UNKNOWN_KIND))
              .when(is_created & ver.isNull(), F.lit(MISSING_VERSION))
              .when((is_changed | is_removed) & orig.isNull(), F.lit(MISSING_ORIGINAL))
              .when(is_changed | is_removed, F.coalesce(
                  version_reason(orig),
                  F.when(is_changed, patch_reason(d)),
                  F.when(is_changed, version_reason(new))))
              .otherwise(version_reason(new)))
    oid, tid = F.col("object_id"), F.col("type_id")
    ok = F.col("reason").isNull()
    before = F.when(ok & (is_changed | is_removed), version_object(orig, oid, tid))
    after = F.when(ok & (is_created | is_changed), version_object(new, oid, tid))
    return (staged.withColumn("reason", reason)
            .select("event_id", "object_id", "type_id", before.alias("before"), after.alias("after"),
                    "reason", "event_kind", "event_time"))


def event_rejects(converted: DataFrame) -> DataFrame:
    """The events that cannot become deltas, with the reason (a quarantine table)."""
    return (converted.filter(F.col("reason").isNotNull())
            .select("event_id", "object_id", "type_id", "event_kind", "reason"))


def event_scan(events: DataFrame, type_id: int, after_event: int | None = None) -> DataFrame:
    """One type's events after an event cursor (exclusive); both filters reach the Parquet scan."""
    ev = events.filter(F.col("type_id") == type_id)
    return ev if after_event is None else ev.filter(F.col("event_id") > F.lit(after_event))


def event_head(events: DataFrame) -> DataFrame:
    """Per object type: the largest event id (the hand-over point) and the distinct event count."""
    return (events.groupBy("type_id")
            .agg(F.max("event_id").alias("head_event_id"),
                 F.count_distinct("event_id").alias("events")))


def default_cursor(events: DataFrame, before: str = "2025-01-01 00:00:00") -> Column:
    """Aggregate column: the largest event id whose event time is before ``before``, else 0."""
    return F.coalesce(F.max(F.when(F.col("event_time") < F.lit(before).cast("timestamp"),
                                   F.col("event_id"))), F.lit(0).cast("long"))
