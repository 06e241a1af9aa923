"""Distributed ranking in a total order without gathering rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table


def rank_in_order(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the given total order.

    A global window would move every row into one task. Instead the rows are range-partitioned
    and sorted within partitions; ids are assigned in that order and the sorted rows are written
    once, because range bounds are sampled anew whenever the rows are computed again. The counts
    per partition (one small row each, so broadcasting them is bounded by the partition count) give
    each partition's starting position.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_ = stage_table(sorted_, "in-order")
    # Within a partition the ids are consecutive: partition id in the upper bits, row index below.
    with_row = sorted_.withColumn("_row", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = with_row.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    starts = starts.select("_pid", F.coalesce("_start", F.lit(0)).alias("_start"))
    return (with_row.join(F.broadcast(starts), "_pid")
            .withColumn(name, F.col("_start") + F.col("_row") + 1)
            .drop("_pid", "_mid", "_row", "_start"))
