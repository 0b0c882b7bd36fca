"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.session import Scratch


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (a, b).

    Works by turns: every node hands its larger neighbours to its smallest
    one, then its smaller ones. Links shrink to stars in a number of rounds
    that grows with the logarithm of the longest path. Each round is written
    to the checkpoint folder and replaces the last; no node's neighbours are gathered in one place.
    """
    scratch = Scratch(links.sparkSession)
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    current, mark = scratch.write("links", ordered), None
    while True:
        found = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if tuple(found) == mark or not found[0]:
            return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
        mark = tuple(found)
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _smallest_neighbour(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        current = scratch.write("links", smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
