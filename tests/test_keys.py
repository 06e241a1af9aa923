"""Key parsing, formatting, ordering, packing and ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linref.functions.keys import enum_decode, key_format, key_pack, key_unpack
from linref.functions.numbers import parse_int32
from linref.operators.order import rank_in_order
from linref.functions.keys import key_order_columns


def test_key_order_and_format(spark):
    keys = [("F", "V", 1, 0, 0), ("R", "V", 1, 0, 0), ("E", "V", 10, 0, 0), ("E", "V", 6, 0, 0), ("E", "P", 6, 0, 0)]
    df = spark.createDataFrame(keys, "category string, phase string, road_number int, section int, subsection int")
    ranked = rank_in_order(df.withColumn("reference", key_format()), key_order_columns(), partitions=3)
    order = [r.reference for r in ranked.orderBy("position").collect()]
    assert order == ["EP6 S0D0", "EV6 S0D0", "EV10 S0D0", "RV1 S0D0", "FV1 S0D0"]
    assert [r.position for r in ranked.orderBy("position").collect()] == [1, 2, 3, 4, 5]


def test_key_pack_round_trip_and_order(spark):
    keys = [("E", "P", 0, 0, 0), ("E", "V", 6, 3, 1), ("S", "F", 32767, 32767, 32767), ("K", "A", 40000, 1, 1),
            ("R", "V", -1, 0, 0)]
    df = spark.createDataFrame(keys, "category string, phase string, road_number int, section int, subsection int")
    rows = df.select("*", key_pack().alias("p")).withColumn("u", key_unpack(F.col("p"))).collect()
    assert rows[3].p is None and rows[4].p is None
    for r in rows[:3]:
        assert (r.u.category, r.u.phase, r.u.road_number, r.u.section, r.u.subsection) == \
            (r.category, r.phase, r.road_number, r.section, r.subsection)
    assert rows[0].p < rows[1].p < rows[2].p


def test_int32_and_enum_decode(spark):
    vals = ["19024", "+19024", " 19024", "19024 ", "١٩٠٢٤", "e", "ſ", "EE", "19099", "2147483648", "-0", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(parse_int32(F.col("v")).alias("n"), enum_decode(F.col("v"), F.lit(11276)).alias("c")).collect()
    assert [r.n for r in rows] == [19024, 19024, None, None, 19024, None, None, None, 19099, None, 0, None]
    assert [r.c for r in rows] == ["E", "E", None, None, "E", "E", "S", None, None, None, None, None]
