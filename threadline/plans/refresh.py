"""Stored analytics tables that follow the export as its files arrive.

A load carries a new export file through all tables, but recomputes only what
it touches: ``threadline.streaming.conversations`` tells which conversations a
file starts or extends, and how loads are stored. Sentiment, features and
entities are computed for these alone, and roll-ups for their customers and
agents alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import schemas
from threadline.operators import enrichment, features, rollups
from threadline.streaming.conversations import (OPENER, finish_load, follow_replies, last_load, loads_until, newest_rows,
                                                stored_conversations, with_numbers, write_load)


def load_export(spark: SparkSession, batch: DataFrame, root: str, lexicon: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Carry the rows of a new export file through all tables under ``root``.

    Returns one row for each conversation that the file started or extended:
    the id of its opening message, ``change``, and its turns before and after.
    Loading a file again changes nothing and returns no rows.
    """
    load = last_load(spark, root) + 1
    followed = follow_replies(spark, batch, load, root)
    scored = followed.turns.withColumn("sentiment", enrichment.sentiment_column("text", lexicon))
    renewed = write_load(features.conversation_features(scored, gazetteer).withColumnRenamed("conversation_id", OPENER),
                         root, "features", load)
    everything = newest_rows(spark, root, "features", load)
    for table, key, roll_up in (("customer_features", "customer_id", rollups.customer_features),
                                ("agent_features", "agent_id", rollups.agent_features)):
        write_load(roll_up(everything.join(renewed.select(key).distinct(), key, "left_semi")), root, table, load)
    return finish_load(followed, load, root)


def stored_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current ``cleaned_messages``, ``conversations``, ``conversation_features``, ``customer_features`` or ``agent_features``.

    They equal those of a batch run over all rows loaded so far.
    """
    last = last_load(spark, root)
    if table == "cleaned_messages":
        return loads_until(spark, root, "clean", last).select(*schemas.CLEAN_MESSAGES.names)
    if table == "conversations":
        return stored_conversations(spark, root)
    if table == "conversation_features":
        return with_numbers(spark, root, newest_rows(spark, root, "features", last), last).select(*schemas.CONVERSATION_FEATURES.names)
    key, schema = {"customer_features": ("customer_id", schemas.CUSTOMER_FEATURES),
                   "agent_features": ("agent_id", schemas.AGENT_FEATURES)}[table]
    return newest_rows(spark, root, table, last, key).select(*schema.names)
