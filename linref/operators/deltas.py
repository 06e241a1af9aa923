"""Decoding landed delta records ``{"before": O, "after": O}`` into typed before/after objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..functions.expressions import let
from ..functions.numbers import parse_int32
from ..schemas import DELTA_JSON

# Reasons a record cannot be decoded, in the order they are tested.
NULL_VALUE = "null_value"
EMPTY_VALUE = "empty_value"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"

RECORD_KEY = ["topic", "partition", "offset"]

# Non-numeric number tokens (NaN, Infinity, INF with an optional sign) in value position.
_NON_NUMERIC = r"([:\[,]\s*)(?:[+-]?(?:Infinity|INF)|NaN)(?=\s*[,\]}])"


def _with_number_ids(o: Column) -> Column:
    """A parsed object with its property entries under integer ids (null where an id is no integer); null stays null."""
    return F.when(o.isNotNull(), F.struct(
        o["object_id"].alias("object_id"),
        o["type_id"].alias("type_id"),
        F.transform(F.map_entries(o["props"]), lambda e: F.struct(parse_int32(e["key"]).alias("key"), e["value"].alias("value"))).alias("props"),
        o["placements"].alias("placements")))


def _object_complete(o: Column) -> Column:
    """True when an object has all four fields, every placement all three, and every
    property id is an integer; true for a null object."""
    placements_ok = F.forall(
        o["placements"],
        lambda p: p.isNotNull() & p["link_id"].isNotNull() & p["start_pos"].isNotNull()
        & p["end_pos"].isNotNull())
    ids_ok = F.forall(o["props"], lambda e: e["key"].isNotNull())
    ok = (o["object_id"].isNotNull() & o["type_id"].isNotNull() & o["props"].isNotNull()
          & o["placements"].isNotNull() & placements_ok & ids_ok)
    return o.isNull() | F.coalesce(ok, F.lit(False))


def _typed_object(o: Column) -> Column:
    """The object with its properties as a map (only applied to complete objects)."""
    return F.when(o.isNotNull(), F.struct(
        o["object_id"].alias("object_id"),
        o["type_id"].alias("type_id"),
        F.map_from_entries(o["props"]).alias("props"),
        o["placements"].alias("placements"),
    ))


def decode_deltas(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason``, ``before`` and ``after`` to delta records; drop ``value``.

    A record decodes when its value is exactly one complete JSON object holding ``before`` and
    ``after`` (each null or a complete object). Unknown fields are ignored. Rejected records keep
    their reason and get null objects. A pure projection: no shuffle.

    Nearly all records are parsed once: wrapped in brackets, a record is one complete object exactly when it parses as a
    one-element array. Only the others, and values with tokens such as NaN, get the checks that find their reason.
    """
    v = F.col(value)
    odd_numbers = v.contains("NaN") | v.contains("Inf") | v.contains("INF")

    def has_sides(text: Column) -> Column:
        return F.size(F.array_intersect(F.json_object_keys(text), F.array(F.lit("before"), F.lit("after")))) == 2

    def sides(d: Column) -> Column:
        return F.struct(_with_number_ids(d["before"]).alias("before"), _with_number_ids(d["after"]).alias("after"))

    def result(why: Column, d: Column) -> Column:
        return F.struct(why.alias("reason"), F.when(why.isNull(), _typed_object(d["before"])).alias("before"),
                        F.when(why.isNull(), _typed_object(d["after"])).alias("after"))

    def examine(r: Column) -> Column:
        text, d, checked = r["v"], r["d"], r["checked"]
        # One complete JSON object: wrapped in brackets it must be a one-element array (this
        # rejects cut-short text and trailing content), and it must be an object.
        # Both ends are looked at by themselves: one expression for the whole text takes most of the time.
        is_object = text.rlike(r"\A\s*\{") & text.rlike(r"\}\s*\z")
        single = F.json_array_length(F.concat(F.lit("["), checked, F.lit("]"))) == 1
        reason = (F.when(text.isNull(), F.lit(NULL_VALUE))
                  .when(text.rlike(r"\A\p{javaWhitespace}*\z"), F.lit(EMPTY_VALUE))
                  .when(~F.coalesce(is_object & single, F.lit(False)), F.lit(MALFORMED))
                  .when(~F.coalesce(has_sides(checked), F.lit(False)), F.lit(MISSING_FIELD))
                  .when(~(_object_complete(d["before"]) & _object_complete(d["after"])), F.lit(MISSING_FIELD)))
        return let(reason, lambda why: result(why, d))

    # The structure checks reject NaN / Infinity number tokens, which the parser accepts;
    # they see a copy with such tokens replaced by 0 (inside a string the copy is still a string).
    checked = F.when(odd_numbers, F.regexp_replace(v, _NON_NUMERIC, "$1 0")).otherwise(v)
    examined = let(F.struct(v.alias("v"), sides(F.from_json(v, DELTA_JSON)).alias("d"), checked.alias("checked")), examine)

    def decode(d: Column) -> Column:
        # A side that is null may also be absent, which the parser does not tell apart. Text that it cannot read gives two nulls.
        both = (d["before"].isNotNull() & d["after"].isNotNull()) | ((d["before"].isNotNull() | d["after"].isNotNull()) & has_sides(v))
        good = d.isNotNull() & both & _object_complete(d["before"]) & _object_complete(d["after"])
        return F.when(F.coalesce(good, F.lit(False)), result(F.lit(None).cast("string"), d)).otherwise(examined)

    array = F.from_json(F.concat(F.lit("["), v, F.lit("]")), ArrayType(DELTA_JSON))
    one = let(array, lambda a: F.when(F.size(a) == 1, let(a[0], sides)))
    plain = v.startswith("{") & v.endswith("}") & ~odd_numbers
    return (records.withColumn("_dec", let(F.when(plain, one), decode))
            .select(*[c for c in records.columns if c != value], "_dec.reason", "_dec.before", "_dec.after"))


def distinct_records(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies are identical, keep one.

    Copies are whole-row equal, so a plain ``distinct`` (a hash aggregate without buffers)
    removes them. The shuffle is an explicit hash repartition on the record key with the
    session's shuffle partition count; the de-duplication reuses it (no second exchange), and
    adaptive execution does not merge it into a few large partitions, so the CPU-heavy JSON
    decoding that follows runs with full parallelism.
    """
    n = partitions or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(n, *RECORD_KEY).distinct()


def delta_source(records: DataFrame) -> DataFrame:
    """Decoded delta records, each record once, with a reason for those that cannot be decoded.

    Columns: topic, partition, offset, record_key, reason, before, after (plus record_time).
    """
    return decode_deltas(distinct_records(records))


def split_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good deltas, quarantined records with their reason)."""
    good = decoded.filter(F.col("reason").isNull())
    bad = decoded.filter(F.col("reason").isNotNull()).select(
        *RECORD_KEY, "record_key", "reason", *([c for c in ["record_time"] if c in decoded.columns]))
    return good, bad


def changelog_compact(records: DataFrame) -> DataFrame:
    """Newest record per (topic, record_key) among distinct records; kept only when it decodes
    with a non-null after. The after image replays the object's latest extents in full.

    One shuffle by (topic, record_key) with a partial max aggregation, so a hot key is
    combined map-side instead of being gathered into one task.
    """
    newest = (distinct_records(records.filter(F.col("record_key").isNotNull()))
              .groupBy("topic", "record_key")
              .agg(F.max_by(F.struct("partition", "offset", "value"),
                            F.struct("offset", "partition")).alias("r"))
              .select("topic", "record_key", "r.partition", "r.offset", "r.value"))
    decoded = decode_deltas(newest)
    return (decoded.filter(F.col("reason").isNull() & F.col("after").isNotNull())
            .select("topic", "partition", "offset", "record_key", "after"))
