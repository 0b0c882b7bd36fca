"""A Merkle tree over the rows of a table, with the proof that belongs to each row.

Rows of a group are leaves in order. Every ``FAN`` neighbours get one parent,
the digest of theirs joined, up to one digest for the group; these digests are
the leaves of a last tree, whose top stands for the whole table. A row's proof
holds its siblings on every level, which is all it takes to find out later
whether the row is still the one that was recorded.

Leaves are numbered within their group and dealt into blocks of ``BLOCK``, so
that a group of any size is spread over many tasks. Inside a block, the nodes
of a level stand a fixed number of rows apart: ``lag`` and ``lead`` columns,
masked by a node's slot and the length of its run, give its siblings, and the
first row of a run hashes the parent. Tops of blocks form a table of their own,
which climbs the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.session import Scratch, scratch_path, stage

FAN = 8
BLOCK_LEVELS = 3
BLOCK = FAN**BLOCK_LEVELS
SIDES = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts joined."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values, each as its UTF-8 length, a colon and the value; ``-`` stands for null.

    Lengths keep neighbouring values apart, so different rows never read alike.
    """
    values = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
                    for value in values])


def _number(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Position of every leaf in its tree, from 0, and the tree's size.

    Leaves are sorted by range over many tasks and numbered there; a table
    with one row for each task and tree supplies the offsets.
    """
    spark = leaves.sparkSession
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stage(ranges.withColumn("task", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()),
                   scratch_path(spark, "sorted-leaves"))
    runs = placed.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    trees = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(trees.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = runs.select("tree", "task", (before - F.col("first")).alias("offset"), F.sum("n").over(trees).alias("size"))
    return placed.join(offsets, ["tree", "task"]).withColumn("position", F.col("place") + F.col("offset")).drop(
        "task", "place", "offset")


def _climb_block(nodes: DataFrame) -> DataFrame:
    """Adds each node's ``sides`` on the levels inside its block and ``top``, set in the block's first row only."""
    rows = nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).withColumn("level0", F.col("node"))
    block = Window.partitionBy("tree", "block").orderBy("position")
    for level in range(BLOCK_LEVELS):
        apart = FAN**level
        node, here = F.floor(F.col("position") / apart), f"level{level}"
        slot, nodes_here = node % FAN, F.ceil(F.col("size") / apart)
        run = F.least(F.lit(FAN), nodes_here - node + slot)
        before = [F.when(slot >= back, F.lag(here, back * apart).over(block)) for back in range(FAN - 1, 0, -1)]
        after = [F.when(slot + ahead < run, F.lead(here, ahead * apart).over(block)) for ahead in range(1, FAN)]
        starts, climbs = F.col("position") % apart == 0, nodes_here > 1
        rows = rows.withColumn("side", F.when(starts & climbs, F.struct(
            F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))))
        parent = F.when(climbs, digest(F.col(here), F.col("side.after"))).otherwise(F.col(here))
        rows = rows.withColumn(f"level{level + 1}", F.when(F.col("position") % (apart * FAN) == 0, parent)).withColumnRenamed(
            "side", f"side{level}")
    # The first row below a node carries its siblings; the rows after it take them from there.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = [F.last(f"side{level}", ignorenulls=True).over(so_far) if level else F.col("side0") for level in range(BLOCK_LEVELS)]
    return rows.withColumn("sides", F.filter(F.array(*sides), lambda side: side.isNotNull()).cast(SIDES)).withColumnRenamed(
        f"level{BLOCK_LEVELS}", "top").drop(*[f"{name}{level}" for name in ("level", "side") for level in range(BLOCK_LEVELS)])


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then the tops of their blocks, and so on; the last table holds one node for each tree."""
    tiers, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tops = _climb_block(tiers[-1]).where(F.col("top").isNotNull()).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"))
        tiers.append(stage(tops, scratch_path(leaves.sparkSession, "block-tops")))
        largest = -(-largest // BLOCK)
    return tiers


def _with_sides(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``sides`` up to the root; ``above`` has those of each tree's top, and its other columns."""
    gained = [name for name in above.columns if name not in ("tree", "sides")]
    rows = tiers[-1].join(above, "tree")
    for nodes in reversed(tiers[:-1]):
        upper = rows.select("tree", F.col("position").alias("block"), F.col("sides").alias("above"), *gained)
        rows = _climb_block(nodes).join(upper, ["tree", "block"]).withColumn("sides", F.concat("sides", "above")).drop(
            "above", "block", "top")
    return rows


def prove_rows(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """The given rows with ``subroot`` (their group's digest), ``root`` (the table's) and ``proof``.

    ``proof`` lists, from the lowest level to the root, the digests before and
    after the node on the way up, joined; both are empty where a run has one
    node only. Rows are ordered by ``order`` (nulls first), ties by their leaf,
    so repeated rows have places of their own. Rows with null as group form one
    group, the first. An empty table gives no rows. Columns of ``leaves`` keep
    their names and values; rename those named like the three new ones.
    """
    spark, columns = leaves.sparkSession, leaves.columns
    # A mark before the group's text keeps null apart from every text and sorts it first.
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    scratch = Scratch(spark)
    rows = scratch.write("leaves", leaves.select(
        named.alias("tree"), F.col(leaf).alias("node"), F.struct(*order).alias("key"), F.struct("*").alias("row")))
    tiers = _tiers(_number(rows, ["key", "node"]))
    scratch.remove("leaves")
    groups = _tiers(_number(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node"), ["key"]))
    root = groups[-1].select("tree", F.array().cast(SIDES).alias("sides"), F.col("node").alias("root"))
    above = _with_sides(groups, root).select(F.col("key").alias("tree"), "sides", F.col("node").alias("subroot"), "root")
    return _with_sides(tiers, above).select(*[F.col("row")[name].alias(name) for name in columns], "subroot", "root",
                                            F.col("sides").alias("proof"))


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to; it is the recorded one only if the leaf is."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, side: digest(side["before"], node, side["after"]))


def proof_digest(proof: str | Column) -> Column:
    """One digest of all siblings in a proof, in order."""
    return digest(F.array_join(F.transform(proof, lambda side: F.concat(side["before"], side["after"])), ""))
