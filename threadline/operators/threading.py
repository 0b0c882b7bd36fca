"""Rebuilding reply chains into numbered conversations.

A conversation starts at an opener (a customer message that answers nothing)
and follows the first listed reply of each message while that reply is a
cleaned message not yet in the chain. Every message has at most one next
message, so the reply graph is a set of paths and cycles; chains can share
tails, so a message may belong to several conversations.

The walk uses pointer doubling: round ``r`` knows the first ``2**r``
positions of every chain and a jump table to the message ``2**r`` steps
ahead, so a chain of length L needs about log2(L) rounds of equi-joins no
matter how long it is. Keeping the smallest position of each message per
chain is exactly the stop-at-first-repeat rule. Rows whose chain ends within
the current jump retire and leave the iteration, so later rounds only touch
the few long chains. Each round is written to the checkpoint folder, which
keeps plans short and makes a lost executor cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.text import first_link_id
from threadline.session import Scratch, scratch_path, stage

MAX_ROUNDS = 64  # 2**64 steps: more than any chain of 64-bit ids can need


def is_opener() -> Column:
    """Whether a cleaned message is inbound and has no parent id (a missing parent does not count)."""
    return F.col("inbound") & first_link_id("in_response_to_tweet_id").isNull()


def find_openers(clean: DataFrame) -> DataFrame:
    return clean.where(is_opener()).select("tweet_id", "author_id", "created_at", "row_seq")


def number_conversations(openers: DataFrame, partitions: int | None = None) -> DataFrame:
    """Consecutive ids from 1 by ``created_at`` (nulls last), then ``row_seq``."""
    order = [F.col("created_at").asc_nulls_last(), F.col("row_seq").asc()]
    return number_rows(openers, "tweet_id", order, "conversation_id", partitions)


def number_rows(rows: DataFrame, key: str, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """``key`` of every row with its place in ``order``, from 1, as ``name``.

    A range-partitioned sort spreads the rows over many tasks; each task
    numbers its sorted run locally and a per-partition offset (one row per
    partition) makes the numbers global, so no single task sees every row.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(key, F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().alias("_pos"))
    )
    local = stage(local, scratch_path(spark, "row-order"))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition, so this window is bounded by the partition count.
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).fillna(0, subset=["_offset"])
    return local.join(F.broadcast(offsets), "_part").select(
        key,
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias(name),
    )


def next_links(clean: DataFrame) -> DataFrame:
    """``(x, y)``: message x's first reply y, kept only when y is a cleaned message."""
    ids = clean.select(F.col("tweet_id").alias("y"))
    edges = clean.select(F.col("tweet_id").alias("x"), first_link_id("response_tweet_id").alias("y")) \
        .where(F.col("y").isNotNull())
    return edges.join(ids, "y", "left_semi").select("x", "y")


def walk_reply_chains(clean: DataFrame, numbered: DataFrame) -> DataFrame:
    """``(conversation_id, turn_index, tweet_id)`` for every numbered opener's chain."""
    spark = clean.sparkSession
    scratch = Scratch(spark)
    jump = scratch.write("reply-jumps", next_links(clean))
    seeds = numbered.select(
        F.col("conversation_id").alias("o"), F.lit(0).alias("i"), F.col("tweet_id").alias("x")
    )
    active = seeds
    done_parts = []
    step = 1
    for _ in range(MAX_ROUNDS):
        joined = active.join(jump, "x", "left")
        # A row whose message has no jump ends its chain within this step,
        # so it never extends again and leaves the iteration.
        retired = joined.where(F.col("y").isNull()).select("o", "i", "x", F.lit(True).alias("done"))
        moving = joined.where(F.col("y").isNotNull())
        extended = moving.select("o", "i", "x").unionByName(
            moving.select("o", (F.col("i") + F.lit(step)).alias("i"), F.col("y").alias("x"))
        )
        # The smallest position of a message within a chain is its only
        # position: a later one means the walk came back to it.
        kept = extended.groupBy("o", "x").agg(F.min("i").alias("i")) \
            .select("o", "i", "x", F.lit(False).alias("done"))
        round_rows = stage(retired.unionByName(kept), scratch_path(spark, "reply-walk"))
        done_parts.append(round_rows.where(F.col("done")).drop("done"))
        active = round_rows.where(~F.col("done")).drop("done")
        grew = active.where(F.col("i") >= step).limit(1).count() > 0
        if not grew:
            break
        jump = scratch.write("reply-jumps", jump.alias("a").join(jump.alias("b"), F.col("a.y") == F.col("b.x"))
                             .select(F.col("a.x").alias("x"), F.col("b.y").alias("y")))
        step *= 2
    scratch.remove("reply-jumps")
    result = active
    for part in done_parts:
        result = result.unionByName(part)
    return result.select(
        F.col("o").alias("conversation_id"),
        F.col("i").cast("int").alias("turn_index"),
        F.col("x").alias("tweet_id"),
    )


def conversation_turns(clean: DataFrame, chains: DataFrame, scored: DataFrame | None = None) -> DataFrame:
    """Flat turns of every chain of two or more messages, with message fields.

    ``scored`` optionally supplies a ``sentiment`` column per ``tweet_id``.
    """
    multi = chains.where(F.col("turn_index") == 1).select("conversation_id")
    kept = chains.join(multi, "conversation_id", "left_semi")
    cols = [
        "tweet_id",
        F.when(F.col("inbound"), F.lit("customer")).otherwise(F.lit("agent")).alias("speaker"),
        "author_id",
        F.col("clean_text").alias("text"),
        "created_at",
    ]
    source = scored if scored is not None else clean
    if scored is not None:
        cols.append("sentiment")
    msgs = source.select(*cols)
    return kept.join(msgs, "tweet_id").select(
        "conversation_id", "turn_index", "tweet_id", "speaker", "author_id", "text", "created_at",
        *(["sentiment"] if scored is not None else []),
    )


def nest_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation with its turns as an ordered array of structs."""
    ordered = F.array_sort(F.collect_list(F.struct(
        "turn_index", "tweet_id", "speaker", "author_id", "text", "created_at")))
    return turns.groupBy("conversation_id").agg(ordered.alias("_t")).select(
        "conversation_id",
        F.transform("_t", lambda t: F.struct(
            t["tweet_id"].alias("tweet_id"), t["speaker"].alias("speaker"),
            t["author_id"].alias("author_id"), t["text"].alias("text"),
            t["created_at"].alias("created_at"))).alias("turns"),
    )


def flatten_conversations(conversations: DataFrame) -> DataFrame:
    """Nested conversations back to one row per turn, ``turn_index`` from 0."""
    return conversations.select("conversation_id", F.posexplode("turns").alias("turn_index", "t")).select(
        "conversation_id",
        F.col("turn_index").cast("int").alias("turn_index"),
        "t.tweet_id", "t.speaker", "t.author_id", "t.text", "t.created_at",
    )


def thread_turns(clean: DataFrame, scored: DataFrame | None = None) -> DataFrame:
    """Cleaned messages to the flat turn table of kept conversations.

    The cleaned table is written once to the checkpoint folder, since
    numbering, the jump table and the final join all read it.
    """
    spark = clean.sparkSession
    if scored is not None:
        scored = stage(scored, scratch_path(spark, "clean-messages"))
        clean = scored
    else:
        clean = stage(clean, scratch_path(spark, "clean-messages"))
    numbered = number_conversations(find_openers(clean))
    chains = walk_reply_chains(clean, numbered)
    return conversation_turns(clean, chains, scored)


def thread_conversations(clean: DataFrame) -> DataFrame:
    """Cleaned messages to nested conversations of two or more turns."""
    return nest_turns(thread_turns(clean))
