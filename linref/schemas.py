"""Spark types of the records the library reads and produces."""

from __future__ import annotations

from pyspark.sql import types as T

# One placement of an object on a road link: an interval in fractions of the link's length.
PLACEMENT = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("start_pos", T.DoubleType()),
    T.StructField("end_pos", T.DoubleType()),
])

# A road object as carried by deltas: property id -> value text, placements in order.
OBJECT = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("props", T.MapType(T.IntegerType(), T.StringType())),
    T.StructField("placements", T.ArrayType(PLACEMENT)),
])

# The same object as it is written in JSON: property ids are text.
OBJECT_JSON = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("props", T.MapType(T.StringType(), T.StringType())),
    T.StructField("placements", T.ArrayType(PLACEMENT)),
])

DELTA_JSON = T.StructType([
    T.StructField("before", OBJECT_JSON),
    T.StructField("after", OBJECT_JSON),
])

OBJECT_DDL = OBJECT.simpleString()

# Landed delta feed records (one row per message of a per-type topic).
DELTA_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_key", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_time", T.TimestampType()),
])

PERIOD = T.StructType([T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())])
PROP_VALUE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
PROPS = T.MapType(T.StringType(), PROP_VALUE)
LINE = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("start_pos", T.DoubleType()),
    T.StructField("end_pos", T.DoubleType()),
    T.StructField("lanes", T.ArrayType(T.StringType())),
    T.StructField("direction", T.StringType()),
    T.StructField("side", T.StringType()),
])
POINT = T.StructType([T.StructField("link_id", T.LongType()), T.StructField("pos", T.DoubleType())])
PLACE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("lines", T.ArrayType(LINE)),
    T.StructField("points", T.ArrayType(POINT)),
])
VERSION = T.StructType([
    T.StructField("version_id", T.IntegerType()),
    T.StructField("validity", PERIOD),
    T.StructField("props", PROPS),
    T.StructField("placement", PLACE),
])

# Upstream snapshot rows of road objects.
SNAPSHOT_OBJECT = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("validity", PERIOD),
    T.StructField("props", PROPS),
    T.StructField("placement", PLACE),
])

# Upstream change events.
EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("object_id", T.LongType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_kind", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("version", VERSION),
        T.StructField("version_id", T.IntegerType()),
        T.StructField("original", VERSION),
        T.StructField("prop_changes", PROPS),
        T.StructField("validity", PERIOD),
        T.StructField("placement_change", T.StructType([
            T.StructField("kind", T.StringType()),
            T.StructField("placement", PLACE),
        ])),
    ])),
])

LOOKUP_PATTERN = T.StructType([
    T.StructField("pattern_id", T.LongType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

# Object types that build a road reference, and the property ids of the key parts.
ROAD_SYSTEM_TYPE = 915
SECTION_TYPE = 916
PROP_CATEGORY = 11276
PROP_ROAD_NUMBER = 11277
PROP_PHASE = 11278
PROP_SECTION = 11281
PROP_SUBSECTION = 11284
