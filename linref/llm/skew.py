"""Joins of many rows to a small fact per key, where one key may hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of each key are dealt.
SALTS = 64


def spread_join(rows: DataFrame, facts: DataFrame, keys: list[str], spread_by: str,
                how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join ``rows`` to ``facts`` (one row per key), dealing each key's rows over ``salts`` tasks.

    The distinct (key, salt) pairs of the rows, at most ``salts`` per key, fetch the fact first. The
    rows then join on key and salt, so that no task gets more than a part of a frequent key.
    ``how`` is ``inner`` or ``left``. Null keys match nothing.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(F.lit("salt"), F.col(spread_by)), F.lit(salts)).cast("int"))
    places = dealt.select(*keys, "_salt").distinct().join(facts, keys)
    return dealt.join(places, [*keys, "_salt"], how).drop("_salt")
