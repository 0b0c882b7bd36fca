"""Customers whose opening message got no support reply in time, while messages stream in.

Each load stores what its messages add: openers, and for each message that
was answered the earliest of the new replies. The earliest reply overall is
the smallest of these, in whatever order replies and openers arrive, so a load
reads nothing of earlier ones and a late reply closes or withdraws an alert
by itself. A load that runs again replaces what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.functions.text import first_link_id
from threadline.operators.threading import is_opener
from threadline.streaming.incremental import feed_files, merge_export, read_loads

REPLY_MINUTES = 60
WAITS = "tweet_id long, customer_id string, asked_at timestamp, replied_at timestamp"


def record_waits(added: DataFrame, load: int, root: str) -> None:
    """Store the openers among newly cleaned messages, and the earliest new reply to each answered message."""
    timed = added.where(F.col("created_at").isNotNull())
    openers = timed.where(is_opener()).select(
        "tweet_id", F.col("author_id").alias("customer_id"), F.col("created_at").alias("asked_at"), F.lit(None).cast("timestamp").alias("replied_at"))
    replies = timed.where(~F.col("inbound")).groupBy(first_link_id("in_response_to_tweet_id").alias("tweet_id")).agg(
        F.min("created_at").alias("replied_at")).where(F.col("tweet_id").isNotNull())
    openers.unionByName(replies, allowMissingColumns=True).write.mode("overwrite").parquet(os.path.join(root, "waits", f"load={load}"))


def late_replies(spark: SparkSession, root: str, limit_minutes: int = REPLY_MINUTES) -> DataFrame:
    """Openers without a support reply within ``limit_minutes``, as of all loads so far.

    ``replied_at`` is the reply that closed the alert, null while it is open.
    """
    waits = read_loads(spark, os.path.join(root, "waits"))
    if waits is None:
        waits = spark.createDataFrame([], WAITS)
    alert_at = F.col("asked_at") + F.make_interval(mins=F.lit(limit_minutes))
    return waits.groupBy("tweet_id").agg(
        F.max("customer_id").alias("customer_id"), F.max("asked_at").alias("asked_at"), F.min("replied_at").alias("replied_at")).where(
        F.col("asked_at").isNotNull()).select("tweet_id", "customer_id", alert_at.alias("alert_at"), "replied_at").where(
        "replied_at is null or replied_at > alert_at")


def stream_late_replies(spark: SparkSession, source: str, root: str, checkpoint: str, limit_minutes: int = REPLY_MINUTES,
                        files_per_batch: int | None = None) -> DataFrame:
    """Take in the export files arriving in ``source``; returns the alerts after the last of them."""
    def handle(batch: DataFrame, load: int) -> None:
        record_waits(merge_export(spark, batch, int(load), root), int(load), root)

    feed_files(spark, source, checkpoint, handle, files_per_batch)
    return late_replies(spark, root, limit_minutes)
