"""A versioned, recoverable store of the index state, updated one batch of delta records at a time.

Layout under ``root``::

    v=<version>/extents/part=<n>   every extent identity with its deciding change (removals kept)
    v=<version>/refs/part=<n>      (link, key) references of the live extents
    v=<version>/index/part=<n>     key -> links, keys whose links all went away kept with an empty list
    v=<version>/changes            the batch's net reference changes
    _commits/<version>             written last; a version without it does not exist for readers

The state is cut into parts: extents and references by the hash of their link, the index by the hash of its
key. A batch reads and writes anew only the parts that its records touch. Its commit names, for every part, the
version whose folder holds it, so untouched parts stay where they are and every version can be read.

A commit also names the stream and its batch: re-running a committed batch returns its stored result, while a
stream that counts its batches anew adds new versions. Re-running an uncommitted batch overwrites its partial
files. So a stream using the store through ``foreachBatch`` is exactly once and readers always see a committed version.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import KEY_PARTS, key_format
from ..operators.deltas import RECORD_KEY, decode_deltas, distinct_records
from ..operators.extents import IDENTITY, extent_diff
from ..operators.references import link_references, reference_changes
from ..schemas import ROAD_SYSTEM_TYPE, SECTION_TYPE

_EXTENT_STATE_DDL = ("link_id bigint, type_id int, object_id bigint, placement_index int, start_pos double, "
                     "end_pos double, props_key array<struct<key:int,value:string>>, code bigint")
_BATCH_DDL = (_EXTENT_STATE_DDL + ", reject struct<topic:string,partition:int,offset:bigint,record_key:bigint,reason:string,"
              "record_time:timestamp>")
_REFS_DDL = ("link_id bigint, reference string, category string, phase string, road_number int, "
             "section int, subsection int")
_INDEX_DDL = ("reference string, category string, phase string, road_number int, section int, "
              "subsection int, link_ids array<bigint>, link_count int")
_CHANGES_DDL = _REFS_DDL + ", removed boolean"
_LAYOUT_DDL = "parts int, extents map<string,int>, refs map<string,int>, index map<string,int>"
#: Columns whose hash gives a row's part, for each table that is kept in parts.
_PART_KEYS = {"extents": ["link_id"], "refs": ["link_id"], "index": KEY_PARTS}
_DDL = {"extents": _EXTENT_STATE_DDL, "refs": _REFS_DDL, "index": _INDEX_DDL}

#: Parts of a new store. A store for billions of extents takes some thousands, so that small batches stay cheap.
PARTS = 16


class IndexStore:
    """Versioned index state in a folder (local path or any Hadoop file system URI).

    ``parts`` counts for a new store; one that has versions keeps the number it began with.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = PARTS):
        self.spark = spark
        self.parts = parts
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path(self.root)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._jvm = jvm

    # --- versions ------------------------------------------------------------------------------
    def _p(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{rel}")

    def committed(self) -> list[int]:
        """Committed versions, ascending."""
        d = self._p("_commits")
        if not self._fs.exists(d):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(d))

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.committed() if before is None or v < before]
        return vs[-1] if vs else None

    def commits(self) -> DataFrame:
        """(version, stream, batch_id, previous, committed_at) of every committed version."""
        ddl = "version int, stream string, batch_id bigint, previous int, committed_at string"
        if not self.committed():
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).option("recursiveFileLookup", "true").json(f"{self.root}/_commits")

    def version_of(self, stream: str, batch_id: int) -> int | None:
        """The version that holds a batch of a stream, or None before it is committed."""
        row = self.commits().filter((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).first()
        return row["version"] if row else None

    def _commit(self, version: int, info: dict) -> None:
        out = self._fs.create(self._p(f"_commits/{version}"), True)
        out.write(bytearray(json.dumps(info).encode()))
        out.close()

    def table_path(self, table: str, version: int) -> str:
        return f"{self.root}/v={version}/{table}"

    def layout(self, version: int | None) -> dict:
        """The number of parts, and for each table the version whose folder holds each part."""
        if version is None:
            return {"parts": self.parts, "extents": {}, "refs": {}, "index": {}}
        row = self.spark.read.schema(_LAYOUT_DDL).json(f"{self.root}/_commits/{version}").first()
        return {"parts": row["parts"]} | {t: {int(p): v for p, v in row[t].items()} for t in _PART_KEYS}

    def _read_parts(self, table: str, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], _DDL[table])
        return self.spark.read.schema(_DDL[table]).parquet(*[f"{self.table_path(table, v)}/part={p}" for p, v in places.items()])

    def _write_parts(self, table: str, rows: DataFrame, version: int, parts: int) -> dict[int, int]:
        """Write rows by part into the version's folder; return where the parts that got rows now are."""
        path = self.table_path(table, version)
        (rows.withColumn("part", _part(table, parts)).hint("rebalance", F.col("part"))
         .write.mode("overwrite").partitionBy("part").parquet(path))
        names = [s.getPath().getName() for s in self._fs.listStatus(self._jvm.org.apache.hadoop.fs.Path(path))]
        return {int(n.removeprefix("part=")): version for n in names if n.startswith("part=")}

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table of a committed version (the latest by default); empty before the first."""
        v = self.latest() if version is None else version
        if table in _PART_KEYS:
            return self._read_parts(table, self.layout(v)[table])
        if v is None:
            return self.spark.createDataFrame([], _CHANGES_DDL)
        return self.spark.read.schema(_CHANGES_DDL).parquet(self.table_path(table, v))

    def all_changes(self) -> DataFrame:
        """The net reference changes of every committed version, with that version as ``v``."""
        paths = [self.table_path("changes", v) for v in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], _CHANGES_DDL + ", v int")
        return self.spark.read.schema(_CHANGES_DDL + ", v int").option("basePath", self.root).parquet(*paths)

    def live_extents(self, version: int | None = None) -> DataFrame:
        return self.read("extents", version).filter(F.col("code") % 2 == 1).drop("code")

    # --- one batch -----------------------------------------------------------------------------
    def apply_batch(self, records: DataFrame, batch_id: int, stream: str = "") -> DataFrame:
        """Fold a batch of raw delta records into the state as the next version; return the
        batch's net reference changes (as stored). ``stream`` names what ``batch_id`` counts."""
        done = self.version_of(stream, batch_id)
        if done is not None:
            return self.read("changes", done)
        prev = self.latest()
        v = 0 if prev is None else prev + 1
        before = self.layout(prev)
        parts = before["parts"]
        # One pass decodes the records and leaves the deciding change of each extent, and beside them the rejected records.
        # Everything after reads that table.
        _batch_extents(decode_deltas(distinct_records(records))).write.mode("overwrite").parquet(self.table_path("batch", v))
        read = self.spark.read.schema(_BATCH_DDL).parquet(self.table_path("batch", v))
        read.filter("reject is not null").select("reject.*").write.mode("overwrite").parquet(self.table_path("quarantine", v))
        batch = read.filter("reject is null").drop("reject")
        link_parts = _touched_parts("extents", batch, parts)

        # A batch has each extent once, so only parts with earlier extents need merging.
        earlier = _only(before["extents"], link_parts)
        merged = batch if not earlier else (self._read_parts("extents", earlier).unionByName(batch)
                                            .groupBy(*IDENTITY).agg(F.max("code").alias("code")))
        extents = self._write_parts("extents", merged, v, parts)
        live = self._read_parts("extents", extents).filter(F.col("code") % 2 == 1).drop("code")
        old_refs = self._read_parts("refs", _only(before["refs"], link_parts))
        if earlier:  # else the parts have no other links than the batch
            touched = batch.select("link_id").distinct()
            live, old_refs = (rows.join(touched, "link_id", "left_semi") for rows in (live, old_refs))
        changes = reference_changes(old_refs, link_references(live)[0])
        changes.write.mode("overwrite").parquet(self.table_path("changes", v))
        changes = self.read("changes", v)

        # References and index follow from the stored changes, so that the extents are joined only once.
        removed, added = changes.filter("removed"), changes.filter("not removed").drop("removed")
        changed_parts = _touched_parts("refs", changes, parts)
        new_refs = (self._read_parts("refs", _only(before["refs"], changed_parts))
                    .join(removed, ["link_id", *KEY_PARTS], "left_anti").unionByName(added))
        refs = self._write_parts("refs", new_refs, v, parts)
        key_parts = _touched_parts("index", changes, parts)
        index = self._write_parts("index", _change_links(self._read_parts("index", _only(before["index"], key_parts)), changes), v, parts)

        after = {"extents": _replace(before["extents"], link_parts, extents), "refs": _replace(before["refs"], changed_parts, refs),
                 "index": _replace(before["index"], key_parts, index)}
        self._commit(v, {"version": v, "stream": stream, "batch_id": batch_id, "previous": prev, "parts": parts, **after,
                         "committed_at": datetime.now(timezone.utc).isoformat()})
        return changes

    def index(self, version: int | None = None, include_empty: bool = False) -> DataFrame:
        idx = self.read("index", version)
        return idx if include_empty else idx.filter(F.col("link_count") > 0)


def _batch_extents(decoded: DataFrame) -> DataFrame:
    """The deciding change of each road-system and section extent in decoded records, and a row for each record with a reason."""
    code = F.col("offset") * 2 + F.when(F.col("removed"), 0).otherwise(1)
    reject = F.when(F.col("reason").isNotNull(), F.struct(*RECORD_KEY, "record_key", "reason", "record_time"))
    diff = extent_diff(decoded.withColumn("reject", reject), ["offset", "reject"], with_props_key=True, keep="reject")
    return (diff.filter(F.col("type_id").isin(ROAD_SYSTEM_TYPE, SECTION_TYPE) | F.col("reject").isNotNull())
            .groupBy(*IDENTITY, "reject").agg(F.max(code).alias("code")))


def _part(table: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(*_PART_KEYS[table]), F.lit(parts)).cast("int")


def _touched_parts(table: str, rows: DataFrame, parts: int) -> set[int]:
    """The parts of a table that hold the links or keys of ``rows``: at most ``parts`` numbers."""
    return {r["part"] for r in rows.select(_part(table, parts).alias("part")).distinct().collect()}


def _only(places: dict[int, int], parts: set[int]) -> dict[int, int]:
    return {p: v for p, v in places.items() if p in parts}


def _replace(before: dict[int, int], touched: set[int], written: dict[int, int]) -> dict[int, int]:
    """Where each part is after a batch. A touched part without rows has no folder any more."""
    return {p: v for p, v in before.items() if p not in touched} | written


def _change_links(index: DataFrame, changes: DataFrame) -> DataFrame:
    """Index rows after the net changes of their keys; a key that loses its last link stays with an empty list."""
    by_key = changes.groupBy(*KEY_PARTS).agg(F.collect_list(F.when(F.col("removed"), F.col("link_id"))).alias("removed"),
                                             F.collect_list(F.when(~F.col("removed"), F.col("link_id"))).alias("added"))
    none = F.array().cast("array<bigint>")
    kept = F.array_except(F.coalesce("link_ids", none), F.coalesce("removed", none))
    links = F.array_sort(F.array_union(kept, F.coalesce("added", none)))
    return (index.select(*KEY_PARTS, "link_ids").join(by_key, KEY_PARTS, "full_outer").withColumn("link_ids", links)
            .select(key_format().alias("reference"), *KEY_PARTS, "link_ids", F.size("link_ids").alias("link_count")))
