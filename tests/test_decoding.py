"""Which values count as one complete JSON delta, and digits of other scripts in property ids."""

from __future__ import annotations

from linref.operators.deltas import decode_deltas


def test_only_one_whole_object_decodes(spark):
    good = '{"before":null,"after":null}'
    # The broken values are made up for this test.
    values = {f" \n{good}\t\n": None, f"{good} x": "malformed", f"x{good}": "malformed", f"{good}{{}}": "malformed", f"[{good}]": "malformed",
              good[:-1]: "malformed", "}{": "malformed", '{"before":null,"before":null}': "missing_field", '{"after":null}': "missing_field"}
    found = decode_deltas(spark.createDataFrame(list(zip(values, values)), "value string, given string")).collect()
    assert {r["given"]: r["reason"] for r in found} == values


def test_property_ids_in_other_digits(spark):
    value = '{"before":null,"after":{"object_id":1,"type_id":915,"props":{"11277":"6","\u0663":"a"},"placements":[]}}'
    assert decode_deltas(spark.createDataFrame([(value,)], "value string")).first()["after"]["props"] == {11277: "6", 3: "a"}
