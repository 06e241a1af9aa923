"""Small builders of delta records for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from linref.schemas import DELTA_RECORD

EV6 = {"11276": "19024", "11278": "19032", "11277": "6"}


def sec(section=1, subsection=1):
    return {"11281": str(section), "11284": str(subsection)}


def obj(object_id, type_id, props, *placements):
    """An object; placements are link ids (0..1) or (link, start, end) tuples."""
    pls = []
    for p in placements:
        link, s, e = (p, 0.0, 1.0) if isinstance(p, int) else p
        pls.append({"link_id": link, "start_pos": s, "end_pos": e})
    return {"object_id": object_id, "type_id": type_id, "props": props, "placements": pls}


def records(spark, deltas, start=datetime(2024, 1, 1)):
    """Delta records from (before, after) pairs, in order: topic by type, offsets increasing."""
    rows = []
    for i, (b, a) in enumerate(deltas):
        o = a or b
        topic = f"objects-{o['type_id']}"
        rows.append((topic, 0, i, o["object_id"], json.dumps({"before": b, "after": a}),
                     start + timedelta(days=i)))
    return spark.createDataFrame(rows, DELTA_RECORD)


def index_of(df):
    return {r["reference"]: sorted(r["link_ids"]) for r in df.collect()}
