"""Report queries over the stored feature tables, as the dashboard pages use them.

Each is a lazy DataFrame the caller collects. Rankings are exposed as a
``rank`` column so the order survives any later shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.operators.rollups import week_start

HISTOGRAM_BINS = 15


def overview_kpis(cf: DataFrame) -> DataFrame:
    return cf.agg(
        F.count(F.lit(1)).alias("conversations"),
        F.avg("final_sentiment").alias("avg_final_sentiment"),
        (F.avg("first_response_time_sec") / F.lit(60.0)).alias("avg_first_response_min"),
        F.avg("sentiment_improvement").alias("avg_sentiment_improvement"),
    )


def intent_distribution(cf: DataFrame) -> DataFrame:
    counts = cf.groupBy("intent").agg(F.count(F.lit(1)).alias("conversations"))
    w = Window.orderBy(F.col("conversations").desc(), F.col("intent").asc_nulls_last())
    return counts.select(F.row_number().over(w).alias("rank"), "intent", "conversations")


def conversation_sentiment_view(cf: DataFrame) -> DataFrame:
    return cf.select("conversation_id", "intent", "num_messages", "initial_sentiment", "final_sentiment")


def sentiment_by_intent(cf: DataFrame) -> DataFrame:
    return cf.groupBy("intent").agg(F.avg("final_sentiment").alias("avg_final_sentiment"))


def weekly_intent_trend(cf: DataFrame) -> DataFrame:
    weekly = (
        cf.where(F.col("started_at").isNotNull())
        .groupBy(week_start("started_at").alias("week_start"), "intent")
        .agg(F.count(F.lit(1)).alias("conversations"))
    )
    # The window sees one row per (week, intent), not per conversation.
    weeks = F.size(F.collect_set("week_start").over(Window.partitionBy())).cast("bigint")
    return weekly.withColumn("distinct_weeks", weeks)


def improvement_histogram(cf: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts over ``bins`` equal-width bins from the minimum to the maximum improvement."""
    spark = cf.sparkSession
    lo, hi = cf.agg(F.min("sentiment_improvement"), F.max("sentiment_improvement")).first()
    schema = "bin int, lower double, upper double, conversations bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    x = F.col("sentiment_improvement")
    if width == 0:
        bin_expr = F.lit(0)
    else:
        bin_expr = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = cf.where(x.isNotNull()).groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("conversations"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lower = F.lit(lo) + F.col("bin") * F.lit(width)
    return frame.join(counts, "bin", "left").select(
        "bin", lower.alias("lower"), (lower + F.lit(width)).alias("upper"),
        F.coalesce("conversations", F.lit(0)).alias("conversations"),
    )


def ending_outcomes(cf: DataFrame) -> DataFrame:
    outcome = F.when(F.col("final_sentiment") >= 0, F.lit("Positive")).otherwise(F.lit("Negative"))
    return cf.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("conversations"))


def sentiment_stages(cf: DataFrame) -> DataFrame:
    return cf.select("conversation_id", "intent", "initial_sentiment", "final_sentiment").unpivot(
        ["conversation_id", "intent"], ["initial_sentiment", "final_sentiment"], "stage", "sentiment")


def _products(cf: DataFrame) -> DataFrame:
    return cf.select("intent", "final_sentiment", F.explode(F.array_distinct("products")).alias("product"))


def product_sentiment(cf: DataFrame) -> DataFrame:
    return _products(cf).groupBy("product").agg(
        F.count(F.lit(1)).alias("conversations"), F.avg("final_sentiment").alias("avg_final_sentiment"))


def intent_product_matrix(cf: DataFrame) -> DataFrame:
    return _products(cf).groupBy("intent", "product").agg(
        F.count(F.lit(1)).alias("conversations"), F.avg("final_sentiment").alias("avg_final_sentiment"))


def distinct_intents(cf: DataFrame) -> DataFrame:
    intents = cf.select("intent").distinct()
    return intents.select(F.row_number().over(Window.orderBy(F.col("intent").asc_nulls_last())).alias("rank"),
                          "intent")


def filter_conversations(cf: DataFrame, intents: Sequence[str] | None = None,
                         pattern: str | None = None) -> DataFrame:
    """Conversations with an intent in ``intents`` and a customer id matching ``pattern``.

    An empty list or pattern applies no filter. The pattern is a regular
    expression matched anywhere in the id, ignoring case, Unicode-aware.
    """
    out = cf
    if intents:
        out = out.where(F.col("intent").isin(list(intents)))
    if pattern:
        out = out.where(F.coalesce(F.col("customer_id").rlike("(?iu)" + pattern), F.lit(False)))
    return out.select("conversation_id", "customer_id", "agent_id", "intent", "final_sentiment", "started_at")


def conversation_detail(cf: DataFrame, turns: DataFrame, conversation_id: int) -> DataFrame:
    """One conversation's ordered turns with its intent, entities and sentiment arc."""
    conv = cf.where(F.col("conversation_id") == F.lit(conversation_id)).select(
        "conversation_id", "intent", "products", "locations", "order_numbers",
        "initial_sentiment", "final_sentiment", "sentiment_improvement")
    t = turns.where(F.col("conversation_id") == F.lit(conversation_id)) \
        .select("conversation_id", "turn_index", "speaker", "text")
    return t.join(conv, "conversation_id").select(
        "conversation_id", "turn_index", "speaker", "text", "intent", "products", "locations",
        "order_numbers", "initial_sentiment", "final_sentiment", "sentiment_improvement")


def segment_sizes(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment_name").agg(F.count(F.lit(1)).alias("customers"))


def customer_segment_view(segments: DataFrame) -> DataFrame:
    return segments.select("customer_id", "conversation_count", "avg_sentiment", "refund_requests", "segment_name")


def segment_intent_mix(segments: DataFrame, cf: DataFrame) -> DataFrame:
    """How each segment's conversations spread over intents."""
    names = segments.select("customer_id", "segment_name")
    counts = cf.where(F.col("customer_id").isNotNull()).select("customer_id", "intent") \
        .join(names, "customer_id").groupBy("segment_name", "intent").agg(F.count(F.lit(1)).alias("conversations"))
    total = F.sum("conversations").over(Window.partitionBy("segment_name"))
    return counts.withColumn("share", F.col("conversations") / total)
