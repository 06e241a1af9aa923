"""Extents: one placement of one object version, and the fold of their additions and removals.

An extent's identity is all seven fields (link, start, end, placement index, object id, type id,
properties). Properties are carried as ``props_key``, the map's entries sorted by id, so that
equal maps compare and group alike regardless of entry order (Spark cannot group on maps).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import ROAD_SYSTEM_TYPE, SECTION_TYPE

IDENTITY = ["link_id", "type_id", "object_id", "placement_index", "start_pos", "end_pos", "props_key"]
EXTENT_COLUMNS = ["link_id", "type_id", "object_id", "placement_index", "start_pos", "end_pos", "props"]


def props_key(props: Column) -> Column:
    """Order-insensitive, groupable form of a property map."""
    return F.sort_array(F.map_entries(props))


def _by_index(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """One row per placement index of a delta: before's and after's placement at that index
    (either may be null), with each side's object fields and sorted property entries computed
    once per record. Plain projections and one ``posexplode``: all in generated code."""
    b, a = F.col("before"), F.col("after")
    empty = F.array().cast("array<struct<link_id:bigint,start_pos:double,end_pos:double>>")
    per_record = deltas.select(
        *keys,
        b["object_id"].alias("_bo"), b["type_id"].alias("_bt"), props_key(b["props"]).alias("_bk"),
        a["object_id"].alias("_ao"), a["type_id"].alias("_at"), props_key(a["props"]).alias("_ak"),
        F.arrays_zip(F.coalesce(b["placements"], empty).alias("b"),
                     F.coalesce(a["placements"], empty).alias("a")).alias("_z"))
    same = F.coalesce(F.col("_bo").eqNullSafe(F.col("_ao")) & F.col("_bt").eqNullSafe(F.col("_at"))
                      & F.col("_bk").eqNullSafe(F.col("_ak")), F.lit(False))
    # The outer form keeps the optimizer from inferring a "non-empty array" filter and pushing
    # it (and with it the JSON decoding) below the de-duplication shuffle; the row it yields for
    # an empty array has null placements and produces no extent.
    return (per_record.withColumn("_same", same)
            .select(*keys, "_bo", "_bt", "_bk", "_ao", "_at", "_ak", "_same",
                    F.posexplode_outer("_z").alias("placement_index", "_p"))
            .withColumn("placement_index", F.col("placement_index").cast("int")))


def _extent(side: str, flag: Column, flag_name: str) -> Column:
    p = F.col(f"_p.{side}")
    o, t, k = ("_bo", "_bt", "_bk") if side == "b" else ("_ao", "_at", "_ak")
    return F.struct(flag.alias(flag_name), p["link_id"].alias("link_id"), p["start_pos"].alias("start_pos"),
                    p["end_pos"].alias("end_pos"), F.col(o).alias("object_id"), F.col(t).alias("type_id"),
                    F.col(k).alias("props_key"))


def explode_extents(deltas: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per placement of before and of after (side 'before' / 'after'), with its index
    and the object's properties. A pure projection plus explode; no shuffle."""
    keys = keys or ["topic", "partition", "offset"]
    z = _by_index(deltas, keys)
    both = F.array(F.when(F.col("_p.b").isNotNull(), _extent("b", F.lit("before"), "side")),
                   F.when(F.col("_p.a").isNotNull(), _extent("a", F.lit("after"), "side")))
    return (z.select(*keys, "placement_index", F.explode_outer(both).alias("e"))
            .filter(F.col("e").isNotNull())
            .select(*keys, "e.side", "placement_index", "e.link_id", "e.start_pos", "e.end_pos",
                    "e.object_id", "e.type_id", F.map_from_entries("e.props_key").alias("props")))


def extent_diff(deltas: DataFrame, keys: list[str] | None = None, with_props_key: bool = False,
                keep: str | None = None) -> DataFrame:
    """Extent removals (before only) and additions (after only) of each delta.

    Because the placement index is part of the identity, extent i of before can only equal
    extent i of after; comparing by index makes the diff linear in the placement count and a
    pure projection (no shuffle). A property edit re-emits every extent as removed and added.
    A delta whose key column ``keep`` is not null gives one row without an extent instead.
    """
    keys = keys or ["topic", "partition", "offset"]
    z = _by_index(deltas, keys)
    pb, pa = F.col("_p.b"), F.col("_p.a")
    unchanged = F.col("_same") & F.coalesce(pb.eqNullSafe(pa) & pb.isNotNull(), F.lit(False))
    both = F.array(F.when(pb.isNotNull() & ~unchanged, _extent("b", F.lit(True), "removed")),
                   F.when(pa.isNotNull() & ~unchanged, _extent("a", F.lit(False), "removed")))
    wanted = F.col("e").isNotNull()
    if keep:
        both = F.when(F.col(keep).isNull(), both)
        wanted = wanted | F.col(keep).isNotNull()
    out = (z.select(*keys, "placement_index", F.explode_outer(both).alias("e"))
           .filter(wanted)
           .select(*keys, "e.removed", "e.link_id", "e.type_id", "e.object_id", "placement_index",
                   "e.start_pos", "e.end_pos", F.map_from_entries("e.props_key").alias("props"),
                   *(["e.props_key"] if with_props_key else [])))
    return out


def fold_extents(diff: DataFrame, types: tuple[int, ...] = (ROAD_SYSTEM_TYPE, SECTION_TYPE)) -> DataFrame:
    """Per extent identity, the change with the highest offset decides.

    Returns every identity with ``removed`` and ``offset`` of its deciding change, removals
    included, so that later batches merge into it and an older change can never revive what a
    newer one removed. Records of one object share topic and partition, so offsets order them.
    The decision is one ``max`` over the long ``offset * 2 + is_addition``: a fixed-width hash
    aggregate with map-side combining, so a hot extent's many changes collapse before the shuffle.
    ``diff`` must carry ``props_key`` (``extent_diff(..., with_props_key=True)``).
    """
    code = F.col("offset") * 2 + F.when(F.col("removed"), 0).otherwise(1)
    return (diff.filter(F.col("type_id").isin(*types))
            .groupBy(*IDENTITY)
            .agg(F.max(code).alias("_d"))
            .select(*IDENTITY, (F.col("_d") % 2 == 0).alias("removed"),
                    F.shiftright(F.col("_d"), 1).alias("offset")))


def live_extents(folded: DataFrame) -> DataFrame:
    """Identities whose deciding change is an addition."""
    return folded.filter(~F.col("removed")).drop("removed")


def extent_state(deltas: DataFrame) -> DataFrame:
    """Live road-system and section extents at the end of the feed (seven identity fields)."""
    folded = fold_extents(extent_diff(deltas, with_props_key=True))
    return live_extents(folded).select(*IDENTITY)


def with_props(extents: DataFrame) -> DataFrame:
    """Replace ``props_key`` by the ``props`` map, in the public column order."""
    return extents.withColumn("props", F.map_from_entries("props_key")).select(*EXTENT_COLUMNS)


def link_extent_sets(live: DataFrame) -> DataFrame:
    """Per (link, type): live extent count and the distinct object ids, ascending."""
    return (live.groupBy("link_id", "type_id")
            .agg(F.count(F.lit(1)).alias("extents"),
                 F.array_sort(F.collect_set("object_id")).alias("object_ids")))


def link_join(live: DataFrame) -> DataFrame:
    """Links carrying both live road-system and section extents, with each side's size.

    A single aggregation by link; no join of the two sides is needed for the counts.
    """
    sys_ = F.col("type_id") == ROAD_SYSTEM_TYPE
    sec_ = F.col("type_id") == SECTION_TYPE
    return (live.groupBy("link_id")
            .agg(F.count(F.when(sys_, 1)).alias("system_extents"),
                 F.count(F.when(sec_, 1)).alias("section_extents"),
                 F.count_distinct(F.when(sys_, F.col("object_id"))).alias("system_objects"),
                 F.count_distinct(F.when(sec_, F.col("object_id"))).alias("section_objects"))
            .filter((F.col("system_extents") > 0) & (F.col("section_extents") > 0)))
