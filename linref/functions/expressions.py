"""Expression helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Implemented as a one-element ``transform``: the optimizer treats the result as one
    non-trivial expression, so later projections reference it instead of copying ``value``
    (for example a JSON parse) into every consumer.
    """
    return F.get(F.transform(F.array(value), body), 0)
