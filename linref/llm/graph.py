"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linref.llm.skew import spread_join
from linref.session import stage_table

#: Links that a task holds at once when it shortens its own part of a graph.
HELD_LINKS = 1 << 20


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (smallest node, other node) that connect what the given links connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    low, high, name = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        x, y = name[low], name[high]
        apart = x != y
        if not apart.any():
            break
        np.minimum.at(name, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := name[name], name):
            name = up
    other = name != np.arange(len(nodes))
    return nodes[name[other]], nodes[other]


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by stars, a bounded number of links at a time."""
    held, count = [], 0
    for batch in batches:
        held.append((batch["low"].to_numpy(), batch["high"].to_numpy()))
        count += batch.num_rows
        if count >= HELD_LINKS:
            held = [stars(*map(np.concatenate, zip(*held)))]
            count = len(held[0][0])
            if count > HELD_LINKS // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["low", "high"])
                held, count = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in stars(*map(np.concatenate, zip(*held)))], ["low", "high"])


def named_nodes(links: DataFrame) -> DataFrame:
    """(node, component) for every node of stars (low, high) around the smallest nodes."""
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each task first ties the nodes of its own links to their smallest one. Then each round ties all neighbours of a node to its smallest one,
    first the larger neighbours, then the smaller ones. The links become stars around the smallest nodes after a number of rounds that grows
    with the logarithm of their number. Every round is written to the shared folder, so lost executors cost no earlier round. Links with a
    null end and links of a node to itself are left out.
    """
    pairs = links.where("a <> b").select(F.least("a", "b").cast("bigint").alias("low"), F.greatest("a", "b").cast("bigint").alias("high"))
    links = stage_table(pairs.mapInArrow(_shorten, "low bigint, high bigint").distinct(), "links")
    while not _are_stars(links):
        both = links.select("low", "high").unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy("low").agg(F.least("low", F.min("high")).alias("root"))
        large = spread_join(both.where("high > low"), least, ["low"], "high").select(F.col("root").alias("low"), "high").distinct()
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        tied = large.join(roots, "high")
        small = tied.select(F.col("root").alias("low"), "high").unionByName(
            tied.where("low <> root").select(F.col("root").alias("low"), F.col("low").alias("high"))).distinct()
        links = stage_table(small, "links")
    return named_nodes(links)


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either the smallest of its links or the larger end of a single one."""
    ends = links.select(F.col("low").alias("node"), F.lit(0).alias("larger")).unionByName(links.select(F.col("high").alias("node"), F.lit(1).alias("larger")))
    return ends.groupBy("node").agg(F.sum("larger").alias("larger"), F.count("*").alias("links")).where("larger > 0 and links > 1").isEmpty()
