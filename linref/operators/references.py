"""Road references: key parts of objects, the interval overlap join, references per link and the
key-to-links index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import let
from ..functions.keys import KEY_PARTS, category_from_code, key_format, key_order, phase_from_code
from ..functions.numbers import parse_int32
from ..schemas import (PROP_CATEGORY, PROP_PHASE, PROP_ROAD_NUMBER, PROP_SECTION,
                       PROP_SUBSECTION, ROAD_SYSTEM_TYPE, SECTION_TYPE)
from ..session import stage_table

MISSING_PART = "missing_part"
NOT_INTEGER = "not_integer"
UNKNOWN_CODE = "unknown_code"


_PARTS = [("category", PROP_CATEGORY, category_from_code), ("phase", PROP_PHASE, phase_from_code),
          ("road_number", PROP_ROAD_NUMBER, None), ("section", PROP_SECTION, None),
          ("subsection", PROP_SUBSECTION, None)]
_SYSTEM_PARTS = ["category", "phase", "road_number"]
_SECTION_PARTS = ["section", "subsection"]


def with_key_parts(df: DataFrame, props: Column, type_id: Column, prefix: str = "") -> DataFrame:
    """Add the object's part of the road-reference key and the first problem, by object type.

    Road systems (915) give category, phase and road number; sections (916) give section and
    subsection; the other type's parts are null. Values are integers (any-script digits, 32-bit,
    nothing trimmed); category and phase must be known enum codes. ``problem`` is null when the
    type's parts are all good, else 'missing_part', 'not_integer' or 'unknown_code' for the first
    bad part. Built in stages (raw text, integer, decoded) so no expression is repeated.
    """
    is_sys = type_id == ROAD_SYSTEM_TYPE
    is_sec = type_id == SECTION_TYPE
    raw = df.select("*", *[F.when(is_sys if n in _SYSTEM_PARTS else is_sec,
                                  F.try_element_at(props, F.lit(pid))).alias(f"_raw_{n}")
                           for n, pid, _ in _PARTS])
    ints = raw.select("*", *[parse_int32(F.col(f"_raw_{n}")).alias(f"_int_{n}") for n, _, _ in _PARTS])
    vals = ints.select("*", *[(dec(F.col(f"_int_{n}")) if dec else F.col(f"_int_{n}")).alias(prefix + n)
                              for n, _, dec in _PARTS])

    def problem(n: str) -> Column:
        return (F.when(F.col(f"_raw_{n}").isNull(), F.lit(MISSING_PART))
                .when(F.col(f"_int_{n}").isNull(), F.lit(NOT_INTEGER))
                .when(F.col(prefix + n).isNull(), F.lit(UNKNOWN_CODE)))
    prob = (F.when(is_sys, F.coalesce(*[problem(n) for n in _SYSTEM_PARTS]))
            .when(is_sec, F.coalesce(*[problem(n) for n in _SECTION_PARTS])))
    helper = [f"_raw_{n}" for n, _, _ in _PARTS] + [f"_int_{n}" for n, _, _ in _PARTS]
    return vals.withColumn(prefix + "problem", prob).drop(*helper)


def first_bad_part(props: Column, type_id: int) -> Column:
    """The first key part of an object of this type that cannot be read, as (property_id, value, problem).

    ``value`` is the property's text as it stands. Null when all parts of the type are good.
    """
    names = _SYSTEM_PARTS if type_id == ROAD_SYSTEM_TYPE else _SECTION_PARTS

    def check(pid: int, decode) -> Column:
        def of(raw: Column) -> Column:
            number = parse_int32(raw)
            problem = F.when(raw.isNull(), F.lit(MISSING_PART)).when(number.isNull(), F.lit(NOT_INTEGER))
            if decode:
                problem = problem.when(decode(number).isNull(), F.lit(UNKNOWN_CODE))
            return let(problem, lambda p: F.when(p.isNotNull(), F.struct(
                F.lit(pid).alias("property_id"), raw.alias("value"), p.alias("problem"))))
        return let(F.try_element_at(props, F.lit(pid)), of)

    return F.coalesce(*[check(pid, decode) for name, pid, decode in _PARTS if name in names])


def reference_key(decoded: DataFrame) -> DataFrame:
    """Per decoded delta whose after is a road system or section: its key parts and problem."""
    a = F.col("after")
    base = (decoded.filter(F.col("reason").isNull() & a["type_id"].isin(ROAD_SYSTEM_TYPE, SECTION_TYPE))
            .select("topic", "partition", "offset", a["object_id"].alias("object_id"),
                    a["type_id"].alias("type_id"), a["props"].alias("_props")))
    return (with_key_parts(base, F.col("_props"), F.col("type_id"))
            .select("topic", "partition", "offset", "object_id", "type_id", *KEY_PARTS, "problem"))


# ---------------------------------------------------------------------------------------------
# Interval overlap join
# ---------------------------------------------------------------------------------------------

def _segments(start: Column, end: Column, depth: Column, covers: int) -> Column:
    """The (side, segment) keys of an interval on a busy link.

    A link is halved ``depth`` times. Segment 1 is the whole link, 2n and 2n + 1 are the halves of n; positions outside 0..1 lie in
    the outermost ones. An interval is covered by the fewest whole segments, two per level at most, on side ``covers``. Its first
    point lies in one segment of each level, on the other side.
    """
    def shift(way: str, x: Column, k: Column) -> Column:
        return F.call_function("shift" + way, x, k)

    def keys(leaf: Column, other: Column) -> Column:
        def cover(k: Column) -> Column:
            first, last = shift("right", leaf + shift("left", F.lit(1).cast("long"), k) - 1, k), shift("right", other + 1, k)
            return F.array(F.when((first < last) & (first % 2 == 1), first), F.when((first < last) & (last % 2 == 1), last - 1))
        levels = F.sequence(F.lit(0), depth)
        covering = F.when(start < end, F.array_compact(F.flatten(F.transform(levels, cover)))).otherwise(F.array().cast("array<bigint>"))
        points = F.transform(levels, lambda k: shift("right", F.least(leaf, other), k))
        return F.concat(F.transform(covering, lambda c: F.struct(F.lit(covers).alias("side"), c.alias("segment"))),
                        F.transform(points, lambda c: F.struct(F.lit(1 - covers).alias("side"), c.alias("segment"))))

    leaves = shift("left", F.lit(1).cast("long"), depth)
    ends = [leaves + F.least(leaves - 1, F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), x)) * leaves)) for x in (start, end)]
    return let(F.struct(ends[0].alias("a"), ends[1].alias("b")), lambda x: keys(x["a"], x["b"]))


def overlap_join(left: DataFrame, right: DataFrame, on: str = "link_id",
                 start: str = "start_pos", end: str = "end_pos", tile_pairs: int = 1 << 16) -> DataFrame:
    """Pairs of rows of ``left`` and ``right`` on the same ``on`` value whose intervals overlap:
    ``l.start < r.end AND r.start < l.end`` on exact doubles (touching ends do not overlap,
    reversed intervals are taken as written, NaN never overlaps).

    Output columns: ``on``, then ``l_<col>`` and ``r_<col>`` for every other column.

    Plan: an equi-join with the exact condition as a residual. On links with more than ``tile_pairs`` possible pairs,
    intervals meet only where they share a segment of the link (halves, quarters and so on): of two intervals that overlap, one begins within
    the other, so the first point of the later one lies in exactly one of the segments that cover the earlier one. Segments
    with very many rows on both sides, where long intervals meet, are laid out in tiles of at most about ``tile_pairs`` pairs, each side cut by its own
    number of rows, so that they spread over many tasks.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.filter(~F.isnan(F.col(start)) & ~F.isnan(F.col(end))
                         & F.col(start).isNotNull() & F.col(end).isNotNull() & F.col(on).isNotNull())

    def count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    lft, rgt = clean(left), clean(right)
    possible = F.col("_nl").cast("double") * F.col("_nr")
    busy = count(lft, [on], "_nl").join(count(rgt, [on], "_nr"), on).filter(possible > tile_pairs).select(
        on, F.least(F.lit(40), F.ceil(F.log2(possible / tile_pairs) / 2) + 6).cast("int").alias("_depth"))

    def keyed(df: DataFrame, covers: int) -> DataFrame:
        whole = F.array(F.struct(F.lit(0).alias("side"), F.lit(0).cast("long").alias("segment")))
        keys = F.when(F.col("_depth").isNull(), whole).otherwise(_segments(F.col(start), F.col(end), F.col("_depth"), covers))
        return df.join(busy, on, "left").withColumn("_key", F.explode(keys)).select(*df.columns, "_depth", "_key.side", "_key.segment")

    keys = [on, "side", "segment"]
    lft, rgt = keyed(lft, 0), keyed(rgt, 1)
    edge = int(tile_pairs ** 0.5)
    crowded = count(lft.filter("_depth is not null"), keys, "_nl").join(count(rgt.filter("_depth is not null"), keys, "_nr"), keys).filter(
        possible > tile_pairs).select(*keys, F.ceil(F.col("_nl") / edge).cast("int").alias("_rows"), F.ceil(F.col("_nr") / edge).cast("int").alias("_columns"))

    def tiled(df: DataFrame, prefix: str, own: str, other: str) -> DataFrame:
        given = [c for c in df.columns if c not in (*keys, "_depth")]
        spread = F.xxhash64(*[F.col(c) for c, kind in df.dtypes if c in given and "map<" not in kind])
        size = {c: F.coalesce(F.col(c + "s"), F.lit(1)) for c in ("_row", "_column")}
        return df.join(crowded, keys, "left").select(
            *keys, *(["_depth"] if prefix == "l_" else []), *[F.col(c).alias(prefix + c) for c in given], F.pmod(spread, size[own]).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), size[other] - 1)).alias(other))

    pairs = tiled(lft, "l_", "_row", "_column").join(tiled(rgt, "r_", "_column", "_row"), [*keys, "_row", "_column"])
    ls, le, rs, re = (F.col(c) for c in ("l_" + start, "l_" + end, "r_" + start, "r_" + end))
    left_first = F.least(ls, le) <= F.least(rs, re)
    once = F.col("_depth").isNull() | (left_first == (F.col("side") == 0))
    return pairs.filter((ls < re) & (rs < le) & once).drop("side", "segment", "_row", "_column", "_depth")


# ---------------------------------------------------------------------------------------------
# References per link and the index
# ---------------------------------------------------------------------------------------------

def extents_with_key_parts(live: DataFrame, type_id: int) -> DataFrame:
    """Extents of one type with their key parts (``k_`` columns) read from ``props_key``."""
    side = live.filter(F.col("type_id") == type_id).withColumn("_props", F.map_from_entries("props_key"))
    return with_key_parts(side, F.col("_props"), F.col("type_id"), prefix="k_")


def overlapping_extents(live: DataFrame) -> DataFrame:
    """Every live road-system extent paired with every live section extent it overlaps."""
    cols = ["link_id", "object_id", "placement_index", "start_pos", "end_pos"]
    sys_ = live.filter(F.col("type_id") == ROAD_SYSTEM_TYPE).select(*cols)
    sec_ = live.filter(F.col("type_id") == SECTION_TYPE).select(*cols)
    pairs = overlap_join(sys_, sec_)
    return pairs.select(
        "link_id", F.col("l_object_id").alias("system_object_id"),
        F.col("l_placement_index").alias("system_index"), F.col("l_start_pos").alias("system_start"),
        F.col("l_end_pos").alias("system_end"), F.col("r_object_id").alias("section_object_id"),
        F.col("r_placement_index").alias("section_index"), F.col("r_start_pos").alias("section_start"),
        F.col("r_end_pos").alias("section_end"))


def widest_extents(extents: DataFrame, parts: list[str]) -> DataFrame:
    """Of the extents of each link with equal key parts, the intervals that lie in no other one, each once.

    Whatever overlaps an interval also overlaps every interval around it, so these alone meet all that the extents meet. Extents
    without a position, which overlap nothing, are left out.
    """
    placed = extents.filter(~F.isnan("start_pos") & ~F.isnan("end_pos") & F.col("start_pos").isNotNull() & F.col("end_pos").isNotNull())
    longest = placed.groupBy("link_id", *parts, "start_pos").agg(F.max("end_pos").alias("end_pos"))
    earlier = Window.partitionBy("link_id", *parts).orderBy("start_pos").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("end_pos").over(earlier)
    return longest.withColumn("_reach", reach).filter(F.col("_reach").isNull() | (F.col("end_pos") > F.col("_reach"))).drop("_reach")


def keyed_pairs(live: DataFrame, stage: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid keyed pairs, quarantined pairs).

    Key parts are decoded on each side before the join, and sides that can never give a key
    (missing part, unknown code) are dropped before it. Of the extents with equal key parts only the widest are joined: a busy link
    has very many, and all their pairs give the same few keys. Pairs where a side's key property is not an integer are returned
    separately for quarantine, each as a row of its own; only they are formed for that. With ``stage``, the extents with their key
    parts and all pairs are written once, for callers that use both results.
    """
    keep = F.col("k_problem").isNull() | (F.col("k_problem") == NOT_INTEGER)
    base = ["link_id", "object_id", "placement_index", "start_pos", "end_pos"]

    def side(type_id: int, parts: list[str]) -> DataFrame:
        return (extents_with_key_parts(live, type_id).filter(keep)
                .select(*base, *[F.col("k_" + p).alias(p) for p in parts], F.col("k_problem").alias("problem")))

    sys_, sec_ = side(ROAD_SYSTEM_TYPE, _SYSTEM_PARTS), side(SECTION_TYPE, _SECTION_PARTS)
    if stage:
        sys_, sec_ = stage_table(sys_, "keyed-systems"), stage_table(sec_, "keyed-sections")
    good_sys, good_sec = sys_.filter("problem is null"), sec_.filter("problem is null")
    # Written first, because the overlap join reads each side several times.
    pairs = overlap_join(stage_table(widest_extents(good_sys, _SYSTEM_PARTS), "widest-systems"),
                         stage_table(widest_extents(good_sec, _SECTION_PARTS), "widest-sections"))
    good = pairs.select("link_id", *[F.col("l_" + p).alias(p) for p in _SYSTEM_PARTS], *[F.col("r_" + p).alias(p) for p in _SECTION_PARTS]).distinct()

    bad = overlap_join(sys_.filter("problem is not null"), sec_).unionByName(overlap_join(good_sys, sec_.filter("problem is not null")))
    bad = bad.select(
        "link_id", F.col("l_object_id").alias("system_object_id"), F.col("l_placement_index").alias("system_index"),
        F.col("r_object_id").alias("section_object_id"), F.col("r_placement_index").alias("section_index"),
        F.coalesce("l_problem", "r_problem").alias("problem"))
    if not stage:
        return good, bad
    pairs = stage_table(good.unionByName(bad, allowMissingColumns=True), "keyed-pairs")
    return pairs.filter("problem is null").select(*good.columns), pairs.filter("problem is not null").select(*bad.columns)


def link_references(live: DataFrame, stage: bool = False) -> tuple[DataFrame, DataFrame]:
    """(distinct (link, key) rows with reference text, quarantined pairs)."""
    good, bad = keyed_pairs(live, stage)
    refs = good.withColumn("reference", key_format())
    return refs.select("link_id", "reference", *KEY_PARTS), bad


def build_index(refs: DataFrame) -> DataFrame:
    """Key -> ascending distinct links, from (link, key) rows.

    Aggregation by key with a partial (map-side) collect, so a key carried by very many links
    is combined before the shuffle; the final array is the output itself.
    """
    return (refs.groupBy(*KEY_PARTS)
            .agg(F.array_sort(F.collect_set("link_id")).alias("link_ids"))
            .select(key_format().alias("reference"), *KEY_PARTS, "link_ids",
                    F.size("link_ids").alias("link_count")))


def link_key_sets(refs: DataFrame) -> DataFrame:
    """Per link: its references in key order and their number."""
    return (refs.groupBy("link_id")
            .agg(F.array_sort(F.collect_set(F.struct(key_order().alias("o"), F.col("reference")))).alias("s"))
            .select("link_id", F.transform("s", lambda x: x["reference"]).alias("references"),
                    F.size("s").alias("key_count")))


def reference_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(link, key) pairs in exactly one of two reference sets: removed if only in old.

    Each side is one row per (link, key); a full outer join on that key keeps both anti-join
    halves in one shuffle.
    """
    cols = ["link_id", *KEY_PARTS]
    o = old.select(*cols, F.lit(True).alias("_o"))
    n = new.select(*cols, F.lit(True).alias("_n"))
    j = o.join(n, cols, "full_outer").filter(F.col("_o").isNull() | F.col("_n").isNull())
    return j.select("link_id", key_format().alias("reference"), *KEY_PARTS,
                    F.col("_n").isNull().alias("removed"))
