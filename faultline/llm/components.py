"""Connected components of a link table, each named after its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, component) for every node of `links` (columns a, b) but the smallest of each component.

    Alternating star contraction: nodes hang their larger neighbours, then
    their smaller ones, on the smallest neighbour, until only stars around
    each component's smallest node are left.  Every step writes the smallest
    neighbours and joins them back.  Read from a table, they don't bind the join
    to their own partitioning, so Spark can broadcast them or split a node with
    very many links over tasks.
    """
    table = scratch.write(_downward(links))
    state = _fingerprint(table)
    while True:
        stars = scratch.write(_large_star(table, scratch))
        contracted = scratch.write(_small_star(stars, scratch))
        scratch.drop(stars)
        scratch.drop(table)
        table, previous, state = contracted, state, _fingerprint(contracted)
        if state == previous:
            return table.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return links.where("a <> b").select(*ends).distinct()


def _large_star(links: DataFrame, scratch: Scratch) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = scratch.write(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame, scratch: Scratch) -> DataFrame:
    least = scratch.write(links.groupBy("a").agg(F.min("b").alias("least")))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(moved.unionByName(least.select("a", F.col("least").alias("b"))))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
