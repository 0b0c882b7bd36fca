"""Roll-ups of the conversation feature table to customers, agents and intents.

Every roll-up is one partially aggregated ``groupBy``: per-key sub-results
(refund counts, resolution and escalation shares) are conditional aggregates
in the same pass, so a support handle that owns a large share of conversations is
combined map-side before the shuffle. Rankings run over the aggregated
rows only (agents, intents), never over conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REFUND = "Refund"
# Accuracy of the mergeable quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
# log2 of the distinct-count sketch's buckets: about 0.8% relative error,
# and exact while a group holds only a few hundred distinct values.
DISTINCT_SKETCH_LG_K = 14
EXACT_BELOW = 120


def week_start(ts: str | Column) -> Column:
    """Monday (UTC) on or before the timestamp's UTC date, independent of session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def customer_features(cf: DataFrame) -> DataFrame:
    return cf.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("conversation_count"),
        F.avg("final_sentiment").alias("avg_sentiment"),
        F.avg("sentiment_improvement").alias("avg_sentiment_improvement"),
        F.avg("num_messages").alias("avg_conversation_length"),
        F.avg("first_response_time_sec").alias("avg_response_time_sec"),
        F.count_if(F.col("final_sentiment") < 0).alias("negative_conversations"),
        F.count_if(F.col("intent") == REFUND).alias("refund_requests"),
    )


def refund_requests(cf: DataFrame) -> DataFrame:
    return cf.where(F.col("customer_id").isNotNull()).groupBy("customer_id") \
        .agg(F.count_if(F.col("intent") == REFUND).alias("refund_requests"))


def _agent_aggs() -> list[Column]:
    return [
        F.avg("first_response_time_sec").alias("avg_response_time_sec"),
        F.avg("resolution_time_sec").alias("avg_resolution_time_sec"),
    ]


def _resolution_rate() -> Column:
    return _share(F.col("final_sentiment") >= 0).alias("resolution_rate")


def _escalation_rate() -> Column:
    return _share(F.col("sentiment_improvement") < 0).alias("escalation_rate")


def _exact_mean(name: str) -> Column:
    """Mean that does not depend on the order of summation, so that equal groups tie in a ranking."""
    return (F.sum(F.col(name).cast("decimal(28,12)")).cast("double") / F.count(name)).alias(f"avg_{name}")


def agent_features(cf: DataFrame) -> DataFrame:
    return cf.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("conversations_handled"),
        *_agent_aggs(),
        _exact_mean("sentiment_improvement"),
        _resolution_rate(),
        _escalation_rate(),
    )


def resolution_rate(cf: DataFrame) -> DataFrame:
    return cf.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(_resolution_rate())


def escalation_rate(cf: DataFrame) -> DataFrame:
    return cf.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(_escalation_rate())


def agent_leaderboard(agents: DataFrame) -> DataFrame:
    """Agents by mean improvement, best first; ties by id. One row per agent."""
    w = Window.orderBy(F.col("avg_sentiment_improvement").desc_nulls_last(), F.col("agent_id").asc())
    return agents.select(
        F.row_number().over(w).alias("rank"), "agent_id", "conversations_handled",
        "avg_response_time_sec", "avg_sentiment_improvement", "resolution_rate",
    )


def intent_stats(cf: DataFrame) -> DataFrame:
    stats = cf.groupBy("intent").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.avg("initial_sentiment").alias("avg_initial_sentiment"),
        _exact_mean("final_sentiment"),
        F.avg("sentiment_improvement").alias("avg_sentiment_improvement"),
        F.avg("resolution_time_sec").alias("avg_resolution_time_sec"),
    )
    w = Window.orderBy(F.col("avg_final_sentiment").asc_nulls_last(), F.col("intent").asc_nulls_last())
    return stats.select(F.row_number().over(w).alias("rank"), *stats.columns)


def approx_response_time_quantiles(cf: DataFrame) -> DataFrame:
    """Median and 90th percentile of first response time per agent from a mergeable sketch."""
    q = F.percentile_approx("first_response_time_sec", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        cf.where(F.col("agent_id").isNotNull() & F.col("first_response_time_sec").isNotNull())
        .groupBy("agent_id")
        .agg(F.count(F.lit(1)).alias("responses"), q.alias("_q"))
        .select("agent_id", "responses", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def _agent_weeks(cf: DataFrame) -> DataFrame:
    return cf.where(F.col("agent_id").isNotNull() & F.col("started_at").isNotNull()) \
        .withColumn("week_start", week_start("started_at"))


def approx_distinct_customers_per_agent(cf: DataFrame) -> DataFrame:
    """Distinct customers per agent and week from mergeable HLL sketches; groups near or below 100 are counted exactly."""
    served = _agent_weeks(cf).where(F.col("customer_id").isNotNull())
    estimated = (
        served.groupBy("agent_id", "week_start")
        .agg(F.count(F.lit(1)).alias("conversations"),
             F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_LG_K).alias("_sketch"))
        .select("agent_id", "week_start", "conversations",
                F.hll_sketch_estimate("_sketch").alias("customers"))
    )
    keys = ["agent_id", "week_start"]
    small = estimated.where(F.col("customers") < EXACT_BELOW).select(*keys)
    exact = served.join(small, keys, "left_semi").groupBy(*keys).agg(F.countDistinct("customer_id").alias("_exact"))
    return estimated.join(exact, keys, "left").select(
        *keys, "conversations", F.coalesce("_exact", "customers").alias("customers"))


def weekly_agent_scorecard(cf: DataFrame) -> DataFrame:
    return _agent_weeks(cf).groupBy("agent_id", "week_start").agg(
        F.count(F.lit(1)).alias("conversations"),
        *_agent_aggs(),
        _resolution_rate(),
        _escalation_rate(),
    )
