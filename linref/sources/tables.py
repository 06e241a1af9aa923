"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ["road_objects", "object_events", "delta_records", "lookup_patterns", "ingest_log",
          "consumer_commits", "feed_types"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table: ``<tables_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as a DataFrame; filters and projections applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
