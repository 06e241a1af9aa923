"""Strict integer parsing of text, as a native Column expression."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every non-ASCII decimal digit (Unicode category Nd) and its ASCII value, built from the
    Unicode database so that digits of any script parse like ASCII ones."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Replace decimal digits of any script by their ASCII form; other characters stay."""
    src, dst = _digit_translation()
    return F.translate(c, src, dst)


def parse_int32(c: Column, any_script: bool = True) -> Column:
    """An optional sign then decimal digits, within 32-bit signed range, nothing trimmed; else null.

    ``any_script`` accepts digits of every script (``٣``, ``３``); otherwise only ASCII digits.
    Only text that does not parse as it stands is searched for digits of other scripts, which takes much longer.
    """
    def parse(s: Column) -> Column:
        # Anything but sign-and-digits extracts as '' and casts to null; so does a 32-bit overflow.
        return F.regexp_extract(s, r"\A([+-]?[0-9]+)\z", 1).try_cast("int")

    return F.coalesce(parse(c), parse(ascii_digits(c))) if any_script else parse(c)
