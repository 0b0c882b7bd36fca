"""Cleaning of the raw message export.

Order matters: the first exported copy of an id decides its fate before any
other filter, so a deleted first copy hides every later copy of that id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions import text as tx

RAW_COLUMNS = [
    "tweet_id", "author_id", "inbound", "created_at", "text",
    "response_tweet_id", "in_response_to_tweet_id", "row_seq",
]

SLICES = 1024


def _position_of_row(positions: DataFrame, n: int) -> tuple[int, int]:
    """The ``n``-th smallest ``row_seq``, and how many of the first ``n`` rows hold it.

    Every pass counts the rows in ``SLICES`` slices of the range that is left
    and goes on with the slice that holds the row, so no task sorts anything
    and the caller receives a few counts only.
    """
    low, high = positions.agg(F.min("row_seq"), F.max("row_seq")).first()
    while low < high:
        width = (high - low) // SLICES + 1
        held = positions.where(F.col("row_seq").between(low, high)).groupBy(
            F.expr(f"(row_seq - {low}) div {width}").alias("slice")).count().collect()
        for part, rows in sorted(tuple(row) for row in held):
            if rows >= n:
                low, high = low + part * width, min(high, low + (part + 1) * width - 1)
                break
            n -= rows
    return low, n


def scan_first_rows(tweets: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows earliest in export order, unchanged (a cap for huge inputs).

    Rows without a position are left out. Rows that share a position are
    copies, so any of them may stand for the others at the border.
    """
    if n < 1:
        raise ValueError("n must be a positive integer")
    placed = tweets.where(F.col("row_seq").isNotNull())
    if placed.count() <= n:
        return placed
    last, copies = _position_of_row(placed.select("row_seq"), n)
    return placed.where(F.col("row_seq") < last).unionByName(placed.where(F.col("row_seq") == last).limit(copies))


def dedup_messages(tweets: DataFrame) -> DataFrame:
    """The first exported copy (smallest ``row_seq``) of every non-null id.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so even an id repeated across a third of the input only sends
    one row per map task.
    """
    w = Window.partitionBy("tweet_id").orderBy("row_seq")
    return (
        tweets.where(F.col("tweet_id").isNotNull())
        .withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def drop_deleted(messages: DataFrame) -> DataFrame:
    """Rows whose text is present, not a missing-value token and not deleted."""
    return messages.where(~tx.is_missing_text("text") & ~tx.is_deleted_marker("text"))


def normalize_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed columns plus ``clean_text``: parsed time, boolean flag."""
    return messages.select(
        *(keep or []),
        "tweet_id",
        "author_id",
        tx.normalize_inbound("inbound").alias("inbound"),
        tx.parse_created_at("created_at").alias("created_at"),
        "text",
        "response_tweet_id",
        "in_response_to_tweet_id",
        "row_seq",
        tx.clean_text("text").alias("clean_text"),
    )


def clean_messages(tweets: DataFrame) -> DataFrame:
    """Dedup, drop deleted, normalize, strip links and mentions, drop empties."""
    cleaned = normalize_messages(drop_deleted(dedup_messages(tweets)))
    return cleaned.where(F.length("clean_text") > 0)


def classify_rows(tweets: DataFrame) -> DataFrame:
    """Every export row, normalized, with the first reason cleaning rejects it (null if kept).

    The first copy of each id is found with a partially aggregated
    ``min(row_seq)`` and joined back, which adaptive execution can split when
    one id is very hot. Kept rows carry exactly the ``clean_messages`` columns.
    """
    first_seq = (
        tweets.where(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id").agg(F.min("row_seq").alias("_first_seq"))
    )
    rows = normalize_messages(tweets.join(first_seq, "tweet_id", "left")
                              .withColumn("_later", F.col("row_seq") > F.col("_first_seq")), keep=["_later"])
    reason = (
        F.when(F.col("tweet_id").isNull(), F.lit("null_id"))
        .when(F.col("_later"), F.lit("later_copy"))
        .when(tx.is_missing_text("text"), F.lit("missing_text"))
        .when(tx.is_deleted_marker("text"), F.lit("deleted_marker"))
        .when(F.length("clean_text") == 0, F.lit("empty_after_cleaning"))
    )
    return rows.withColumn("reason", reason).drop("_later")


def kept_rows(classified: DataFrame) -> DataFrame:
    """The cleaned messages among classified rows."""
    return classified.where(F.col("reason").isNull()).drop("reason")


def rejected_rows(classified: DataFrame, *more: str) -> DataFrame:
    """The rejected rows among classified rows, with their reason and any ``more`` columns."""
    return classified.where(F.col("reason").isNotNull()).select("row_seq", "tweet_id", "reason", "text", *more)


def quarantine_rejected_messages(tweets: DataFrame) -> DataFrame:
    """Every rejected export row with its first reason; none is lost silently."""
    return rejected_rows(classify_rows(tweets))
