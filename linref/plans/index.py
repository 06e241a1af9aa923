"""The road-reference index pipeline over a bounded delta feed.

delta records -> decode (quarantine bad records) -> extent diff -> fold to live extents ->
overlap join per link -> keyed (link, reference) rows -> key -> links index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import key_order_columns
from ..operators.deltas import delta_source, split_rejects
from ..operators.extents import extent_diff, fold_extents, live_extents
from ..operators.references import build_index, link_references
from ..session import stage_table


@dataclass
class IndexBuild:
    """All intermediate tables of one index build (lazy DataFrames)."""
    decoded: DataFrame
    rejects: DataFrame
    folded: DataFrame
    live: DataFrame
    references: DataFrame
    pair_rejects: DataFrame
    index: DataFrame


def index_pipeline(records: DataFrame, stage: bool = False, stage_decoded: bool = False) -> IndexBuild:
    """Build every stage of the index from raw delta records.

    With ``stage`` the folded extent state is written to the checkpoint folder first, so the
    overlap join's branches scan that table instead of re-decoding the feed. With ``stage_decoded`` the decoded
    records are written too, for callers that also use the rejects.
    """
    decoded = delta_source(records)
    if stage_decoded:
        decoded = stage_table(decoded, "decoded")
    _, rejects = split_rejects(decoded)
    # Rejected records carry null objects and so give no extents; no filter is needed first.
    folded = fold_extents(extent_diff(decoded, with_props_key=True))
    if stage:
        folded = stage_table(folded, "extent-state")
    live = live_extents(folded)
    refs, pair_rejects = link_references(live, stage)
    return IndexBuild(decoded, rejects, folded, live, refs, pair_rejects, build_index(refs))


def live_extents_of(records: DataFrame, stage: bool = True) -> DataFrame:
    """Live road-system and section extents of a delta feed (with ``props_key``).

    With ``stage`` (the default) the folded state is written to the checkpoint folder once, so
    the several branches of a later overlap join scan it instead of decoding the feed again.
    """
    folded = fold_extents(extent_diff(delta_source(records), with_props_key=True))
    return live_extents(stage_table(folded, "extent-state") if stage else folded)


def link_references_of(records: DataFrame) -> DataFrame:
    """Distinct (link, reference) rows of a delta feed."""
    refs, _ = link_references(live_extents_of(records))
    return refs


def reference_index_of(records: DataFrame) -> DataFrame:
    """The key -> links index of a delta feed: one row per key with at least one link."""
    return build_index(link_references_of(records))


def sort_index(index: DataFrame) -> DataFrame:
    """The index in key order (category and phase in declared order, then the numbers)."""
    return index.orderBy(*key_order_columns())


def write_index(index: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the index range-partitioned and sorted in key order, so that a range or prefix
    lookup reads few files and row groups (min/max statistics on the key columns)."""
    cols = key_order_columns()
    df = index.repartitionByRange(partitions, *cols) if partitions else index.repartitionByRange(*cols)
    df.sortWithinPartitions(*cols).write.mode("overwrite").parquet(path)


def write_build(build: IndexBuild, out_dir: str) -> None:
    """Write the index sorted in key order, and the quarantined records and pairs."""
    write_index(build.index, f"{out_dir}/index")
    build.rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine/records")
    build.pair_rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine/pairs")


def filter_until(records: DataFrame, t) -> DataFrame:
    """The records recorded at or before ``t`` (a timestamp literal or text)."""
    return records.filter(F.col("record_time") <= F.lit(t).cast("timestamp"))
