"""Incremental index maintenance: apply one new batch of delta records to a stored index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import apply_job_conf, new_work_dir
from ..sources.tables import read_table
from .store import IndexStore

DEFAULT_SPLIT = "2025-07-01 00:00:00"


def index_incremental_update(spark: SparkSession, tables_dir: str, t: str = DEFAULT_SPLIT) -> DataFrame:
    """Build the stored state from the records recorded up to ``t`` (version 0), apply every later
    record as one batch (version 1, touched links only) and return that batch's net changes.

    Records are ordered by offset, not by time stamp, so a late record cannot revive what a
    higher offset removed; re-applying batch 1 returns the stored result unchanged.
    """
    apply_job_conf(spark)
    recs = read_table(spark, tables_dir, "delta_records")
    cut = F.lit(t).cast("timestamp")
    store = IndexStore(spark, new_work_dir(spark, "incremental") + "/store")
    store.apply_batch(recs.filter(F.col("record_time") <= cut), 0)
    return store.apply_batch(recs.filter(~(F.col("record_time") <= cut)), 1)


def index_store_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed versions of a store that takes the feed quarter by quarter, so readers can pin one.

    The feed's quarters are few, whatever its size; each is applied as one batch. Versions, their
    predecessors and times come from the store's commits, the key counts from the stored indexes.
    """
    apply_job_conf(spark)
    records = read_table(spark, tables_dir, "delta_records")
    quarter = F.date_trunc("quarter", "record_time")
    store = IndexStore(spark, new_work_dir(spark, "versions") + "/store")
    for i, row in enumerate(records.select(quarter.alias("q")).distinct().orderBy("q").collect()):
        store.apply_batch(records.filter(quarter == F.lit(row["q"])), i)
    counts = None
    for v in store.committed():
        one = store.index(v, include_empty=True).agg(
            F.count(F.when(F.col("link_count") > 0, 1)).alias("live_keys"),
            F.count(F.when(F.col("link_count") == 0, 1)).alias("empty_keys")).withColumn("version", F.lit(v))
        counts = one if counts is None else counts.unionByName(one)
    commits = store.commits()
    if counts is None:
        counts = spark.createDataFrame([], "version int, live_keys bigint, empty_keys bigint")
    return commits.join(counts, "version").select(
        "batch_id", F.col("previous").cast("bigint").alias("previous_version"),
        F.col("committed_at").cast("timestamp").alias("committed_at"), "live_keys", "empty_keys")
