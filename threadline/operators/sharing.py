"""A copy of the message export without customer ids, for use outside the company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.functions.text import MENTION_PATTERN
from threadline.operators.threading import number_rows

# A mention ends where a link begins, as links are stripped before mentions.
LINK_START = "https?://"
NAME_PATTERN = rf"@(?!{LINK_START})({MENTION_PATTERN[1:]}?)(?={LINK_START}|[^\p{{L}}\p{{N}}_]|\z)"
UNKNOWN = "c0"


def pseudonyms(tweets: DataFrame) -> DataFrame:
    """``(name, shared_name)`` of every author: support handles as they are, customers as 'c' and a number.

    A support handle has at least one row that is not inbound. Customers are
    numbered from 1 in the order of their first rows.
    """
    support = F.lower("inbound").isin("false", "0")
    authors = tweets.groupBy(F.col("author_id").alias("name")).agg(
        F.coalesce(F.bool_or(support), F.lit(False)).alias("support"), F.min("row_seq").alias("first_row"))
    numbers = number_rows(authors.where(~F.col("support")), "name", [F.col("first_row").asc_nulls_last(), F.col("name").asc()], "number")
    return authors.where("support").select("name", F.col("name").alias("shared_name")).unionByName(
        numbers.select("name", F.concat(F.lit("c"), F.col("number")).alias("shared_name")))


def share_export(tweets: DataFrame) -> DataFrame:
    """The export with a pseudonym in place of each customer id, in authors and mentions.

    Mentions of names that wrote nothing become '@c0'. All other cells stay as
    they are, so every job gives the same results on the copy, customer ids aside.

    Names are looked up by a join, as there may be any number of them. Rows
    come together again by ``row_seq``; rows that share it are copies.
    """
    mentioned = F.regexp_extract_all("text", F.lit(NAME_PATTERN), 1)
    names = tweets.select("row_seq", F.explode(F.array_distinct(mentioned)).alias("name")).distinct()
    known = pseudonyms(tweets)
    by_row = names.join(known, "name").groupBy("row_seq").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "shared_name"))).alias("shared"))
    # Text between mentions, each piece but the first led by the mention before it.
    between = F.split("text", NAME_PATTERN, -1)
    shared = F.transform(mentioned, lambda name: F.coalesce(F.try_element_at("shared", name), F.lit(UNKNOWN)))
    rest = F.zip_with(shared, F.slice(between, 2, F.size(mentioned)), lambda name, piece: F.concat(F.lit("@"), name, piece))
    text = F.when(F.size(mentioned) > 0, F.concat(between[0], F.array_join(rest, ""))).otherwise(F.col("text"))
    authors = known.withColumnsRenamed({"name": "author_id", "shared_name": "shared_author"})
    return tweets.join(by_row, "row_seq", "left").join(authors, "author_id", "left").select(
        *[{"author_id": F.col("shared_author"), "text": text}.get(name, F.col(name)).alias(name) for name in tweets.columns])
