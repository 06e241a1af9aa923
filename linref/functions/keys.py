"""Road-reference keys as Column expressions: decode, format, parse, order, pack and ranges.

A key has five parts: category letter, phase letter, road number, section and subsection, for
example ``EV6 S3D1``. Key order puts categories and phases in their declared order (not the
alphabet), then compares the three numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .expressions import let
from .numbers import parse_int32

# Category letters in key order, and the enum code of each (property 11276).
CATEGORY_ORDER = ["E", "R", "F", "K", "P", "S"]
CATEGORY_CODES = {19024: "E", 19025: "R", 19026: "F", 19027: "K", 19028: "P", 19029: "S"}
# Phase letters in key order, and the enum code of each (property 11278).
PHASE_ORDER = ["P", "A", "V", "F"]
PHASE_CODES = {19030: "P", 19031: "A", 19032: "V", 19090: "F"}
# Categories whose roads are numbered per municipality; the key cannot tell such roads apart.
MUNICIPAL_CATEGORIES = ["K", "P", "S"]

KEY_PARTS = ["category", "phase", "road_number", "section", "subsection"]

_ASCII_WS = r"[ \t\n\x0B\f\r]"
_UNICODE_WS = r"[\p{javaWhitespace}\p{javaSpaceChar}]"


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _code_map(codes: dict[int, str]) -> Column:
    return F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])


def category_from_code(code_int: Column) -> Column:
    """Category letter of an integer enum code, null when unknown."""
    return F.try_element_at(_code_map(CATEGORY_CODES), code_int)


def phase_from_code(code_int: Column) -> Column:
    """Phase letter of an integer enum code, null when unknown."""
    return F.try_element_at(_code_map(PHASE_CODES), code_int)


def enum_decode(value: Column, property_id: Column) -> Column:
    """Letter of a category (11276) or phase (11278) value given as code or as one letter.

    A code is an integer (any-script digits, optional sign, nothing trimmed) equal to a known
    code; otherwise a single character that upper-cases to a valid letter is accepted.
    """
    code = parse_int32(value)
    by_code = F.when(property_id == 11276, category_from_code(code)).when(
        property_id == 11278, phase_from_code(code))
    up = F.upper(value)
    letters = F.when(property_id == 11276, F.array(*map(F.lit, CATEGORY_ORDER))).when(
        property_id == 11278, F.array(*map(F.lit, PHASE_ORDER)))
    by_letter = F.when((F.length(value) == 1) & F.array_contains(letters, up), up)
    return F.coalesce(by_code, by_letter)


def category_ordinal(category: Column) -> Column:
    """0-based position of a category letter in key order."""
    return (F.array_position(F.array(*map(F.lit, CATEGORY_ORDER)), category) - 1).cast("int")


def phase_ordinal(phase: Column) -> Column:
    """0-based position of a phase letter in key order."""
    return (F.array_position(F.array(*map(F.lit, PHASE_ORDER)), phase) - 1).cast("int")


def key_order(category="category", phase="phase", road_number="road_number",
              section="section", subsection="subsection") -> Column:
    """A struct whose natural ordering is key order."""
    c = _col
    return F.struct(category_ordinal(c(category)).alias("c"), phase_ordinal(c(phase)).alias("p"),
                    c(road_number).alias("n"), c(section).alias("s"), c(subsection).alias("d"))


def key_order_columns(prefix: str = "") -> list[Column]:
    """Sort columns for key order, for orderBy / sortWithinPartitions / repartitionByRange."""
    return [category_ordinal(F.col(prefix + "category")), phase_ordinal(F.col(prefix + "phase")),
            F.col(prefix + "road_number"), F.col(prefix + "section"), F.col(prefix + "subsection")]


def key_format(category="category", phase="phase", road_number="road_number",
               section="section", subsection="subsection") -> Column:
    """Canonical text of a full key, such as ``EV6 S3D1``."""
    c = _col
    return F.concat(c(category), c(phase), c(road_number).cast("string"), F.lit(" S"),
                    c(section).cast("string"), F.lit("D"), c(subsection).cast("string"))


def needs_municipality(category: Column) -> Column:
    """True for categories numbered per municipality (K, P, S)."""
    return category.isin(*MUNICIPAL_CATEGORIES)


def normalize_pattern(text: Column) -> Column:
    """Trim Unicode white space at both ends, then upper-case."""
    return F.upper(F.regexp_replace(text, rf"\A{_UNICODE_WS}+|{_UNICODE_WS}+\z", ""))


# The forms EV6 S3D1, EV6 S3 and EV6 as one pattern with optional section / subsection.
_FORM = rf"\A([A-Z])([A-Z])([0-9]+)(?:{_ASCII_WS}*S([0-9]+)(?:D([0-9]+))?)?\z"


def key_parse(text: Column) -> Column:
    """Parse free text into a struct of ``valid`` and the five key parts.

    Trims Unicode white space and upper-cases. Exactly five tokens split on ASCII white space
    form ``E V 6 3 1`` (numbers with optional sign, digits of any script). Otherwise the whole
    text must be ``EV6 S3D1``, ``EV6 S3`` or ``EV6`` (ASCII digits, optional white space before
    ``S``). Numbers must fit 32 bits and the letters must be a category and a phase; invalid
    rows have null parts, shorter forms null section / subsection.
    """
    def scan(u: Column) -> Column:
        return F.struct(F.split(u, _ASCII_WS + "+").alias("toks"), u.rlike(_FORM).alias("m"),
                        *[F.regexp_extract(u, _FORM, i).alias(f"g{i}") for i in range(1, 6)])

    def parts(r: Column) -> Column:
        toks, m = r["toks"], r["m"]
        five = F.size(toks) == 5
        is_full = m & (r["g5"] != "")
        is_sect = m & (r["g4"] != "") & (r["g5"] == "")
        t0, t1, g1, g2 = F.get(toks, 0), F.get(toks, 1), r["g1"], r["g2"]
        return F.struct(
            (five | is_full | is_sect).alias("need_s"), (five | is_full).alias("need_d"),
            F.when(five, F.when(t0.isin(*CATEGORY_ORDER), t0))
             .when(m, F.when(g1.isin(*CATEGORY_ORDER), g1)).alias("c"),
            F.when(five, F.when(t1.isin(*PHASE_ORDER), t1))
             .when(m, F.when(g2.isin(*PHASE_ORDER), g2)).alias("p"),
            F.when(five, parse_int32(F.get(toks, 2))).when(m, parse_int32(r["g3"], False)).alias("n"),
            F.when(five, parse_int32(F.get(toks, 3)))
             .when(is_full | is_sect, parse_int32(r["g4"], False)).alias("s"),
            F.when(five, parse_int32(F.get(toks, 4))).when(is_full, parse_int32(r["g5"], False)).alias("d"))

    def result(q: Column) -> Column:
        valid = F.coalesce(q["c"].isNotNull() & q["p"].isNotNull() & q["n"].isNotNull()
                           & (~q["need_s"] | q["s"].isNotNull()) & (~q["need_d"] | q["d"].isNotNull()),
                           F.lit(False))

        def w(c: str) -> Column:
            return F.when(valid, q[c])
        return F.struct(valid.alias("valid"), w("c").alias("category"), w("p").alias("phase"),
                        w("n").alias("road_number"), w("s").alias("section"), w("d").alias("subsection"))

    return let(normalize_pattern(text), lambda u: let(scan(u), lambda r: let(parts(r), result)))


def key_parse_strict(text: Column) -> Column:
    """Parse the five-token form ``E V 6 3 1`` split on single spaces, case-sensitive.

    Empty tokens count, tokens after the fifth are ignored, numbers take any-script digits.
    """
    toks = F.split(text, " ", -1)
    enough = F.size(toks) >= 5
    t0, t1 = F.get(toks, 0), F.get(toks, 1)
    cat = F.when(t0.isin(*CATEGORY_ORDER), t0)
    ph = F.when(t1.isin(*PHASE_ORDER), t1)
    rn, sec, sub = (parse_int32(F.get(toks, i)) for i in (2, 3, 4))
    valid = F.coalesce(enough & cat.isNotNull() & ph.isNotNull() & rn.isNotNull()
                       & sec.isNotNull() & sub.isNotNull(), F.lit(False))

    def w(x: Column) -> Column:
        return F.when(valid, x)
    return F.struct(valid.alias("valid"), w(cat).alias("category"), w(ph).alias("phase"),
                    w(rn).alias("road_number"), w(sec).alias("section"), w(sub).alias("subsection"))


def key_pack(category="category", phase="phase", road_number="road_number",
             section="section", subsection="subsection") -> Column:
    """Order-preserving 64-bit packing: two 8-bit ordinals and three 16-bit numbers.

    Null when a number lies outside 0..32767.
    """
    c = _col
    nums = [c(road_number), c(section), c(subsection)]
    fits = None
    for n in nums:
        cond = n.between(0, 32767)
        fits = cond if fits is None else fits & cond
    packed = (F.shiftleft(category_ordinal(c(category)).cast("long"), 56)
              + F.shiftleft(phase_ordinal(c(phase)).cast("long"), 48)
              + F.shiftleft(nums[0].cast("long"), 32)
              + F.shiftleft(nums[1].cast("long"), 16)
              + nums[2].cast("long"))
    return F.when(fits, packed)


def key_unpack(packed: Column) -> Column:
    """The five parts of a packed key."""
    cats = F.array(*map(F.lit, CATEGORY_ORDER))
    phases = F.array(*map(F.lit, PHASE_ORDER))
    return F.struct(
        F.get(cats, F.shiftright(packed, 56).cast("int")).alias("category"),
        F.get(phases, (F.shiftright(packed, 48) % 256).cast("int")).alias("phase"),
        (F.shiftright(packed, 32) % 65536).cast("int").alias("road_number"),
        (F.shiftright(packed, 16) % 65536).cast("int").alias("section"),
        (packed % 65536).cast("int").alias("subsection"),
    )


def _wrap_inc(x: Column) -> Column:
    """x + 1 with 32-bit signed wrap-around."""
    return F.when(x == F.lit(2 ** 31 - 1), F.lit(-(2 ** 31))).otherwise(x + 1).cast("int")


def key_range(parsed: Column) -> Column:
    """Lower and upper bound keys of the range a partial key selects.

    ``lo`` fills absent section / subsection with 0; ``hi`` adds one (wrapping in 32 bits) to
    the last given part and zeroes the parts after it.
    """
    rn, sec, sub = parsed["road_number"], parsed["section"], parsed["subsection"]
    lo = F.struct(parsed["category"].alias("category"), parsed["phase"].alias("phase"),
                  rn.alias("road_number"), F.coalesce(sec, F.lit(0)).alias("section"),
                  F.coalesce(sub, F.lit(0)).alias("subsection"))
    hi_rn = F.when(sec.isNull(), _wrap_inc(rn)).otherwise(rn)
    hi_sec = F.when(sec.isNull(), F.lit(0)).when(sub.isNull(), _wrap_inc(sec)).otherwise(sec)
    hi_sub = F.when(sub.isNull(), F.lit(0)).otherwise(_wrap_inc(sub))
    hi = F.struct(parsed["category"].alias("category"), parsed["phase"].alias("phase"),
                  hi_rn.alias("road_number"), hi_sec.cast("int").alias("section"),
                  hi_sub.alias("subsection"))
    return F.when(parsed["valid"], F.struct(lo.alias("lo"), hi.alias("hi")))
