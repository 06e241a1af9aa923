"""Mixing sources to target weights by balanced sampling (the cube method)."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linref.session import stage_table

#: Rows that one task balances at a time, on average.
BLOCK_ROWS = 50_000
#: Blocks whose undecided rows meet in one block of the next pass.
FAN_IN = 500


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                   limit: float = 2.0) -> DataFrame:
    """(source, source_size, target) from one row per source with (source, source_size).

    The sources, by code point with null last, take the ``weights`` in turn and divide ``share`` times the
    total size among them. No target exceeds ``limit`` times its source; the excess goes to the others
    by weight. In order of size per weight the sources at their limit come first, so the first one that
    stays below it shows what one unit of weight gets.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(names) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(by_room.rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    unit = F.min_by(F.when(F.col("level") < F.col("room"), F.col("level")),
                    F.when(F.col("level") < F.col("room"), F.col("room"))).over(everything)
    return (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(limit)))
            .withColumn("room", F.col("cap") / F.col("weight")).withColumn("level", level)
            .select("source", "source_size", F.least("cap", F.coalesce(unit * F.col("weight"), F.col("cap"))).alias("target")))


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move inclusion chances to 0 or 1, keeping the expected number of rows and their total size.

    Three undecided rows span a direction in which neither total changes; the chances move along it, at
    random to either side, until one of them is decided. At most two rows stay undecided.
    """
    chance = chance.astype(float).tolist()
    sizes, draws = size.astype(float).tolist(), rng.random(len(size)).tolist()
    held: list[int] = []
    for i, p in enumerate(chance):
        if not 1e-9 < p < 1 - 1e-9:
            chance[i] = float(round(p))
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = (sizes[j] for j in held)
        way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        up = min((1 - chance[j]) / w if w > 0 else chance[j] / -w for j, w in zip(held, way) if w)
        down = min(chance[j] / w if w > 0 else (1 - chance[j]) / -w for j, w in zip(held, way) if w)
        step = up if draws[i] * (up + down) < down else -down
        for j, w in zip(held, way):
            chance[j] += step * w
            if not 1e-9 < chance[j] < 1 - 1e-9:
                chance[j] = float(round(chance[j]))
        held = [j for j in held if 0 < chance[j] < 1]
    return np.array(chance)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last two undecided rows so that the total size comes as near as it can to its expected value."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    wanted, chance = float(chance[left] @ size[left]), chance.copy()
    chance[left] = min(product((0.0, 1.0), repeat=len(left)), key=lambda take: (abs(np.dot(take, size[left]) - wanted), take))
    return chance


def _balance(seed: int, last: bool):
    def balance(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("order", "ascending"), ("id", "ascending")])
        group, size = table["group"].to_numpy(), table["size"].to_numpy()
        chance = table["chance"].to_numpy().copy()
        rng = np.random.default_rng([seed, int(table["block"][0].as_py())])
        edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]) if len(group) else []
        for a, b in zip(edges[:-1], edges[1:]):
            chance[a:b] = flight(chance[a:b], size[a:b], rng)
            if last:
                chance[a:b] = land(chance[a:b], size[a:b])
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))
    return balance


def balanced_sample(rows: DataFrame, n_rows: int, seed: int = 0) -> DataFrame:
    """(id, chance): every ``chance`` moved to 0 or 1, each group's row count and total size kept.

    ``rows`` has (id bigint, group bigint, order bigint, size bigint, chance double). Blocks of about
    ``BLOCK_ROWS`` rows are balanced in parallel and leave two rows a group at most. Those meet in ever fewer
    blocks; the last block lands them. ``order`` should follow from the data: it decides
    the blocks, so that a rerun draws the same rows.
    """
    schema = "id bigint, group bigint, order bigint, size bigint, chance double, block bigint"
    blocks = n_rows // BLOCK_ROWS + 1
    left, done = rows.withColumn("block", F.pmod("order", F.lit(blocks))), []
    while True:
        out = left.select(*[x.split()[0] for x in schema.split(", ")]).groupBy("block").applyInArrow(
            _balance(seed + len(done), blocks == 1), schema)
        out = stage_table(out, "balanced")
        decided = F.col("chance").isin(0.0, 1.0)
        done.append(out.where(decided).select("id", "chance"))
        if blocks == 1:
            break
        blocks = blocks // FAN_IN + 1 if blocks > FAN_IN else 1
        left = out.where(~decided).withColumn("block", F.pmod("order", F.lit(blocks)))
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def mix_sources(docs: DataFrame, size: Column, source: str = "source", id_column: str = "doc_id",
                weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, limit: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: adds ``size``, ``source_size``, ``target`` and ``copies``.

    Each source gets its target size (see ``source_targets``). Every document is taken as often as the whole
    part of target / source size says; the cube method draws who is taken once more, such that both
    the size and the number of documents of the source come out near their expected values.

    A null source is a source of its own, last in order. Null sizes count as 0. Rows with equal id and size
    can swap places between reruns, without effect on any total. An empty table gives no rows. Input columns with
    the names of the added ones are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    rows = stage_table(docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                                   F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
                                   F.xxhash64(F.lit(seed), id_column).alias("order"),
                                   F.monotonically_increasing_id().alias("id")), "to-mix")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, limit)
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    targets = stage_table(targets.withColumn("whole", F.floor(rate + 1e-12).cast("int")).withColumn(
        "chance", F.greatest(F.lit(0.0), rate - F.col("whole"))).withColumn("group", F.monotonically_increasing_id()), "targets")
    joined = rows.withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source")))
    drawn = balanced_sample(joined.select("id", "group", "order", "size", "chance"), rows.count(), seed)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return joined.withColumnRenamed("chance", "_chance").join(drawn, "id").select(
        *kept, "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies"))


def take_mix(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The mixed documents themselves: each repeated as often as ``mix_sources`` takes it."""
    mixed = mix_sources(docs, size, **options).where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)
