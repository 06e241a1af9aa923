"""Personal data in texts, also where it is disguised, with positions in the source text."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linref.llm.arrow import bound_batches, text_slices

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each run of digits is tried once, from its first digit.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, each with the letter it stands for.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅοαΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhABEKMHOPCTXIJSoaABEZHIKMNOPTYX"))
DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
INVISIBLE = "​‌‍⁠﻿­"

_DIGITS = "|".join(DIGIT_WORDS)
_SAME = "".join(LOOK_ALIKES) + INVISIBLE + "０-９Ａ-Ｚａ-ｚ"
_LABEL = rf"[A-Za-z0-9{_SAME}-]++"
_POINT = r"(?:[.．]| dot | ?[(\[{] ?dot ?[)\]}] ?)"
_AT = r"(?:[@＠]| ?[(\[{] ?at ?[)\]}] ?)"
# After a bare "at": a domain that ends in letters, unless it is a time or the first part of an address itself.
_HOST = rf"(?:{_LABEL}{_POINT})+[A-Za-z{_SAME}]{{2,}}(?![A-Za-z0-9-])"
_ADDRESS = rf"{_LABEL}(?:(?:[_%+]|{_POINT}){_LABEL})*+(?:{_AT}| at {_HOST})"
_RULES = re.compile(
    rf"(?P<spelled>\b(?:{_DIGITS})(?:[ -]+(?:{_DIGITS}))*\b)"
    r"|(?P<at> ?[(\[{] ?at ?[)\]}] ?)|(?P<dot> ?[(\[{] ?dot ?[)\]}] ?)"
    rf"|(?P<said>(?<=[A-Za-z0-9{_SAME}]) at (?!{_ADDRESS})(?=[A-Za-z0-9-]+(?: dot [A-Za-z0-9-]+)+|{_HOST}))"
    r"|(?P<point>(?<=[A-Za-z0-9]) dot (?=[A-Za-z0-9]))"
    rf"|(?P<one>[{''.join(LOOK_ALIKES)}{INVISIBLE}！-～])", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address holds one @: take the characters before it back to the last match, then the domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of e-mail and IP addresses, card and telephone numbers, by start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def undisguise(text: str, disguises: list[re.Match]) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text with these disguises resolved, and its rewritten parts as (start, end, source start, source end)."""
    out, edits, copied, length = [], [], 0, 0
    for m in disguises:
        if m.lastgroup == "one":
            c = m[0]
            new = "" if c in INVISIBLE else LOOK_ALIKES.get(c) or (chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else c)
        elif m.lastgroup == "spelled":
            new = "".join(DIGIT_WORDS[w] for w in re.split("[ -]+", m[0].lower()))
        else:
            new = "@" if m.lastgroup in ("at", "said") else "."
        start = length + m.start() - copied
        out += [text[copied:m.start()], new]
        copied, length = m.end(), start + len(new)
        edits.append((start, length, m.start(), m.end()))
    return "".join([*out, text[copied:]]), edits


def find_disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show only once disguises are resolved, as ranges of the source text.

    A find counts if a rewritten part lies in it and no ``plain`` one covers it; one that reaches further than a plain one
    stands beside it. A single digit word can be part of a number or a word after it, so the text is read both ways.
    """
    disguises = list(_RULES.finditer(text))
    if not disguises:
        return []
    found = _find_rewritten(text, disguises)
    sure = [m for m in disguises if m[0].lower() not in DIGIT_WORDS]
    if sure and len(sure) < len(disguises):
        found |= _find_rewritten(text, sure)
    return sorted(f for f in found if not any(a <= f[0] and f[2] <= b for a, _, b in plain))


def _find_rewritten(text: str, disguises: list[re.Match]) -> set[tuple[int, int, int]]:
    """Identifiers with a rewritten part in them, once these disguises are resolved."""
    clean, edits = undisguise(text, disguises)
    starts, found = [e[0] for e in edits], set()

    def source(at: int, end: bool) -> int:
        """Where a boundary of the clean text lies in the source; inside a rewritten part, at that part's edge."""
        i = bisect_right(starts, at - end) - 1
        if i < 0:
            return at
        a, b, x, y = edits[i]
        return (y if end else x) if at - end < b else y + at - b

    for start, kind, end in find_identifiers(clean):
        if any(a < end and b > start for a, b, _, _ in edits[max(0, bisect_right(starts, start) - 1):bisect_right(starts, end - 1)]):
            found.add((source(start, False), kind, source(end, True)))
    return found


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``, an array of (kind, start, end, disguised) by start and kind.

    Positions count characters of the whole source text, the end exclusive. Null and empty texts have no spans. Repeated
    rows are searched one by one. An input column ``spans`` is replaced.
    """
    bound_batches(docs.sparkSession)
    names = [c for c in docs.columns if c != "spans"]
    fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])

    def spans(t: str) -> list[dict]:
        plain = find_identifiers(t)
        every = sorted([(*x, False) for x in plain] + [(*x, True) for x in find_disguised(t, plain)])
        return [{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, k, b, d in every]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            found = [spans(t or "") for t in batch[text].to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(found, pa.list_(fields))], [*names, "spans"])

    empty = F.array().cast("array<struct<kind:string,start:int,end:int,disguised:boolean>>")
    return docs.mapInArrow(search, docs.select(*names, empty.alias("spans")).schema)
