"""Uniform shuffle of a table into shards of exact sizes, drawn ahead as a communication matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linref.functions.expressions import let
from linref.session import stage_table

#: Blocks whose matrix rows are drawn one after another; groups of blocks are drawn side by side.
BLOCKS_PER_GROUP = 1024
#: Rows that one task orders in the second permutation, on average.
ROWS_PER_CELL = 10_000


def _uniform(seed: int, *parts) -> Column:
    """A number in [0, 1) that follows from the parts alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def hypergeometric(total: Column, good: Column, draws: Column, u: Column) -> Column:
    """How many of ``draws`` rows, taken without replacement from ``total``, are among ``good``.

    The quantile ``u`` of the hypergeometric distribution, from the ratio of neighbouring
    probabilities. Values more than 12 standard deviations and 12 steps from the mean, whose
    probability is below the precision of a double, are left out.
    """
    t, g, d = (c.cast("double") for c in (total, good, draws))
    mean = F.coalesce(d * g / F.nullif(t, F.lit(0.0)), F.lit(0.0))
    spread = F.sqrt(F.greatest(F.lit(0.0), mean * (t - g) / F.greatest(t, F.lit(1.0)) * (t - d)
                               / F.greatest(t - 1, F.lit(1.0))))
    reach = F.ceil(spread * 12) + 12
    ends = F.struct(
        F.greatest(F.lit(0).cast("bigint"), draws - (total - good), F.floor(mean) - reach).alias("low"),
        F.least(good, draws, F.floor(mean) + reach).alias("high"), t.alias("t"), g.alias("g"), d.alias("d"), u.alias("u"))

    def walk(e: Column, start: Column, take) -> Column:
        return F.aggregate(F.sequence(e.low, e.high), start, take)

    def next_weight(e: Column, w: Column, k: Column) -> Column:
        return w * (e.g - k) * (e.d - k) / ((k + 1) * (e.t - e.g - e.d + k + 1))

    def quantile(e: Column) -> Column:
        mass = walk(e, F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")),
                    lambda a, k: F.struct(F.coalesce(next_weight(e, a.w, k), F.lit(0.0)).alias("w"),
                                          (a["sum"] + a.w).alias("sum")))["sum"]
        first = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"), e.low.alias("at"))
        return let(mass, lambda m: walk(e, first, lambda a, k: F.struct(
            F.coalesce(next_weight(e, a.w, k), F.lit(0.0)).alias("w"), (a["sum"] + a.w).alias("sum"),
            F.when(a["sum"] <= m * e.u, k).otherwise(a["at"]).alias("at")))["at"])

    return let(ends, quantile)


def _counts_by_shard(left: Column, rows: Column, seed: int, name: Column) -> Column:
    """How many of a block's rows go to each shard, given the places left in each."""
    zero = F.lit(0).cast("bigint")
    start = F.struct(F.aggregate(left, zero, lambda a, x: a + x).alias("total"), rows.alias("rows"),
                     F.array().cast("array<bigint>").alias("out"))

    def take(a: Column, place: Column) -> Column:
        drawn = hypergeometric(a.total, place, a["rows"], _uniform(seed, name, F.size(a.out)))
        return let(drawn, lambda k: F.struct((a.total - place).alias("total"), (a["rows"] - k).alias("rows"),
                                             F.concat(a.out, F.array(k)).alias("out")))

    return F.aggregate(left, start, take)["out"]


def _draw_rows(sizes: Column, places: Column, seed: int) -> Column:
    """Matrix rows for ``sizes`` (name, rows), whose columns sum to ``places``."""
    start = F.struct(places.alias("left"), F.array().cast("array<struct<name:bigint,counts:array<bigint>>>").alias("out"))

    def take(a: Column, block: Column) -> Column:
        return let(_counts_by_shard(a.left, block["rows"], seed, block["name"]), lambda row: F.struct(
            F.zip_with(a.left, row, lambda x, y: x - y).alias("left"),
            F.concat(a.out, F.array(F.struct(block["name"].alias("name"), row.alias("counts")))).alias("out")))

    return F.aggregate(sizes, start, take)["out"]


def communication_matrix(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """(block, counts): rows that each block sends to each shard, drawn as a uniform shuffle would.

    ``blocks`` has (block bigint, rows bigint). Shard sizes differ by one row at most. Groups of
    blocks are drawn first, then the blocks of every group in parallel.
    """
    one = F.struct(F.col("block").alias("name"), F.col("rows"))
    groups = (blocks.groupBy(F.floor(F.col("block") / BLOCKS_PER_GROUP).alias("group"))
              .agg(F.sort_array(F.collect_list(one)).alias("blocks"), F.sum("rows").alias("rows")))
    top = groups.agg(F.sum("rows").alias("n"), F.sort_array(F.collect_list(
        F.struct(F.col("group").alias("name"), F.col("rows")))).alias("groups"))
    places = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor(F.col("n") / shards)
                         + F.when(s < F.col("n") % shards, 1).otherwise(0))
    shares = (top.where(F.size("groups") > 0)
              .select(F.explode(_draw_rows(F.col("groups"), places, seed)).alias("g"))
              .select(F.col("g.name").alias("group"), F.col("g.counts").alias("places")))
    return (groups.join(shares, "group")
            .select(F.explode(_draw_rows(F.col("blocks"), F.col("places"), seed + 1)).alias("b"))
            .select(F.col("b.name").alias("block"), F.col("b.counts").alias("counts")))


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Deal the rows into ``shards`` shards in uniformly random order; adds ``shard`` and ``slot``.

    Every partition is permuted locally and written once. The communication matrix says how many rows
    of each partition go to each shard, so shard sizes are exact (at most one row apart). The
    rows are exchanged and permuted again; ``slot`` numbers those of a shard from 0 without gaps.

    Nulls, ties and repeated rows are ordinary rows. An empty table gives no rows. Columns of the
    input named ``shard`` or ``slot`` are replaced.
    """
    whole = rows.select(F.struct("*").alias("row"))
    place = F.monotonically_increasing_id()
    local = (whole.sortWithinPartitions(F.rand(seed)).withColumn("id", place)
             .select("row", F.shiftright("id", 33).alias("block"), F.col("id").bitwiseAND((1 << 33) - 1).alias("rank")))
    local = stage_table(local, "local-permutation")
    sizes = local.groupBy("block").agg(F.count("*").alias("rows"))
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)),
                       lambda i: F.aggregate(F.slice("counts", F.lit(1), i), F.lit(0).cast("bigint"), lambda a, x: a + x))
    matrix = stage_table(communication_matrix(sizes, shards, seed).select("block", ends.alias("ends")), "matrix")

    cells = F.floor(F.lit(local.count()) / (shards * ROWS_PER_CELL)) + 1
    sent = (local.join(matrix, "block")
            .withColumn("shard", F.size(F.filter("ends", lambda e: e <= F.col("rank"))))
            .withColumn("order", F.xxhash64(F.lit(seed + 2), "block", "rank"))
            .withColumn("cell", F.pmod(F.xxhash64(F.lit(seed + 3), "block", "rank"), cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage_table(sent.groupBy("shard", "cell").agg(F.count("*").alias("n"))
                          .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")), "offsets")
    within = Window.partitionBy("shard", "cell").orderBy("order", "block", "rank")
    numbered = sent.withColumn("at", F.row_number().over(within) - 1).join(offsets, ["shard", "cell"])
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return numbered.select(*kept, "shard", (F.col("offset") + F.col("at")).alias("slot"))
