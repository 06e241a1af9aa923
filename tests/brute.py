"""Plain-Python reference implementations used to check the Spark jobs on small tables.

Written directly from the documented semantics, record by record, without Spark.
"""

from __future__ import annotations

import json
import math
import re

CATS = {19024: "E", 19025: "R", 19026: "F", 19027: "K", 19028: "P", 19029: "S"}
PHASES = {19030: "P", 19031: "A", 19032: "V", 19090: "F"}
CAT_ORDER = "ERFKPS"
PHASE_ORDER = "PAVF"


def int32(s):
    """Optional sign then decimal digits of any script, 32-bit; else None."""
    if s is None or not re.fullmatch(r"[+-]?\d+", s):
        return None
    v = int(s)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def decode(value):
    """(reason, before, after) of one delta record value."""
    if value is None:
        return "null_value", None, None
    if value.strip() == "":
        return "empty_value", None, None
    try:
        o = json.loads(value)
    except ValueError:
        return "malformed", None, None
    if not isinstance(o, dict):
        return "malformed", None, None
    if "before" not in o or "after" not in o:
        return "missing_field", None, None
    out = []
    for side in (o["before"], o["after"]):
        if side is None:
            out.append(None)
            continue
        if any(side.get(f) is None for f in ("object_id", "type_id", "props", "placements")):
            return "missing_field", None, None
        pls = []
        for p in side["placements"]:
            if any(p.get(f) is None for f in ("link_id", "start_pos", "end_pos")):
                return "missing_field", None, None
            pls.append((p["link_id"], float(p["start_pos"]), float(p["end_pos"])))
        props = {}
        for k, v in side["props"].items():
            ik = int32(k)
            if ik is None:
                return "missing_field", None, None
            props[ik] = v if v is None or isinstance(v, str) else json.dumps(v)
        out.append({"object_id": side["object_id"], "type_id": side["type_id"],
                    "props": props, "placements": pls})
    return None, out[0], out[1]


def extents(obj):
    if obj is None:
        return set()
    pk = tuple(sorted(obj["props"].items()))
    return {(l, s, e, i, obj["object_id"], obj["type_id"], pk)
            for i, (l, s, e) in enumerate(obj["placements"])}


def live_extents(rows, until=None):
    """rows: dicts with topic, partition, offset, value, record_time."""
    recs = {}
    for r in rows:
        if until is not None and r["record_time"] > until:
            continue
        recs[(r["topic"], r["partition"], r["offset"])] = r
    best = {}
    for (t, p, off), r in recs.items():
        reason, b, a = decode(r["value"])
        if reason:
            continue
        eb, ea = extents(b), extents(a)
        for x, removed in [(x, True) for x in eb - ea] + [(x, False) for x in ea - eb]:
            if x[5] not in (915, 916):
                continue
            nk = _nan_key(x)
            if nk not in best or off > best[nk][0]:
                best[nk] = (off, removed, x)
    return [x for off, removed, x in best.values() if not removed]


def _nan_key(x):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in x)


def key_part(props, pid, codes=None):
    v = int32(props.get(pid))
    if v is None:
        return None
    return codes.get(v) if codes else v


def link_references(live):
    by_link = {}
    for x in live:
        by_link.setdefault(x[0], []).append(x)
    out = set()
    for link, xs in by_link.items():
        for a in xs:
            if a[5] != 915:
                continue
            pa = dict(a[6])
            cat, ph, rn = key_part(pa, 11276, CATS), key_part(pa, 11278, PHASES), key_part(pa, 11277)
            if None in (cat, ph, rn):
                continue
            for b in xs:
                if b[5] != 916:
                    continue
                pb = dict(b[6])
                sec, sub = key_part(pb, 11281), key_part(pb, 11284)
                if None in (sec, sub):
                    continue
                if any(math.isnan(v) for v in (a[1], a[2], b[1], b[2])):
                    continue
                if a[1] < b[2] and b[1] < a[2]:
                    out.add((link, cat, ph, rn, sec, sub))
    return out


def index(refs):
    idx = {}
    for link, *key in refs:
        idx.setdefault(tuple(key), set()).add(link)
    return {k: sorted(v) for k, v in idx.items()}


def key_text(k):
    return f"{k[0]}{k[1]}{k[2]} S{k[3]}D{k[4]}"


def key_sort_key(k):
    return (CAT_ORDER.index(k[0]), PHASE_ORDER.index(k[1]), k[2], k[3], k[4])
