"""Exact duplicates: rows whose normalised texts are equal byte by byte."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linref.llm.skew import spread_join
from linref.session import stage_table


def lower_ascii(text: Column) -> Column:
    """Lower-case the letters A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id", text: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Copies are counted per (128-bit hash, text), so each task sends one row per different text and the
    bytes decide, not the hash. Where different texts share a hash, their rows look up their group by
    hash and text. ``keep`` names the id that stays: ``smallest`` or ``largest``.

    Null text counts as empty. Rows that repeat the kept id are all marked kept. Null ids are never
    chosen while the group has another id. An empty table gives no rows; other columns are not read.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_column).alias("id"), lower_ascii(F.col(text)).alias("t")).withColumn("hash", content_hash(F.col("t")))
    groups = stage_table(texts.groupBy("hash", "t").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
                         .drop("t"), "text-groups")
    clashes = stage_table(groups.groupBy("hash").count().where("count > 1").select("hash"), "hash-clashes")

    marks = texts.select("id", "hash", F.sha2("t", 256).alias("text_sha256"))
    copied = groups.where("group_size > 1")
    plain = spread_join(marks.join(clashes, "hash", "left_anti"), copied, ["hash"], "id", "left")
    clashing = texts.join(clashes, "hash")
    by_text = clashing.groupBy("hash", "t").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    apart = spread_join(clashing, by_text, ["hash", "t"], "id").withColumn("text_sha256", F.sha2("t", 256))

    names = ["id", "keep_id", "group_size", "text_sha256"]
    found = plain.select(*names).unionByName(apart.select(*names))
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_column), keep_id.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, written once, so that every later read finds the same numbers."""
    return stage_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_one_row(rows: DataFrame, groups: DataFrame, id_column: str, keep: str = "smallest") -> DataFrame:
    """One row of each group: the one with the smallest (or largest) id, of equal ids the one with that row number.

    ``rows`` come from ``number_rows``; ``groups`` has (_row, group). Rows without a group stay. A row without an id stays only
    if no row of its group has one.
    """
    groups = stage_table(groups.join(rows.select("_row", F.col(id_column).alias("id")), "_row"), "copy-groups")
    if keep == "smallest":
        best = F.min(F.struct(F.col("id").isNull(), "id", "_row"))
    else:
        best = F.max(F.struct(F.col("id").isNotNull(), "id", "_row"))
    chosen = groups.groupBy("group").agg(best.alias("best")).select("best._row")
    return rows.join(groups.join(chosen, "_row", "left_anti").select("_row"), "_row", "left_anti").drop("_row")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest (or largest) id.

    Rows count, not ids: repeated rows are copies, and different texts under one id or without an id all stay.
    """
    rows = number_rows(docs)
    copies = exact_duplicates(rows, id_column="_row", text=text).where("group_size > 1")
    return keep_one_row(rows, copies.select("_row", F.col("keep_id").alias("group")), id_column, keep)
