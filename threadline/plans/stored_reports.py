"""Report queries over the tables a batch run stored under an output root.

Every report first checks that the stored feature tables it needs exist and
read with their declared schemas, and names every missing one in the error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadline.operators import reports, rollups
from threadline.sources.stored import require_tables

# Report name -> (stored tables it reads, how it is computed from them).
_FROM_FEATURES = {
    "overview_kpis": reports.overview_kpis,
    "intent_distribution": reports.intent_distribution,
    "conversation_sentiment_view": reports.conversation_sentiment_view,
    "sentiment_by_intent": reports.sentiment_by_intent,
    "weekly_intent_trend": reports.weekly_intent_trend,
    "improvement_histogram": reports.improvement_histogram,
    "ending_outcomes": reports.ending_outcomes,
    "sentiment_stages": reports.sentiment_stages,
    "product_sentiment": reports.product_sentiment,
    "intent_product_matrix": reports.intent_product_matrix,
    "distinct_intents": reports.distinct_intents,
    "intent_stats": rollups.intent_stats,
    "weekly_agent_scorecard": rollups.weekly_agent_scorecard,
}

_FROM_SEGMENTS = {
    "segment_sizes": reports.segment_sizes,
    "customer_segment_view": reports.customer_segment_view,
}


def report(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """A named report computed from the stored tables."""
    if name in _FROM_FEATURES:
        tables = require_tables(spark, output_root)
        return _FROM_FEATURES[name](tables["conversation_features"])
    if name in _FROM_SEGMENTS:
        tables = require_tables(spark, output_root)
        return _FROM_SEGMENTS[name](tables["customer_segments"])
    if name == "agent_leaderboard":
        return rollups.agent_leaderboard(require_tables(spark, output_root)["agent_features"])
    if name == "segment_intent_mix":
        tables = require_tables(spark, output_root)
        return reports.segment_intent_mix(tables["customer_segments"], tables["conversation_features"])
    raise KeyError(f"unknown report {name}")


def explorer(spark: SparkSession, output_root: str, intents: Sequence[str] | None = None,
             pattern: str | None = None) -> DataFrame:
    """The conversation explorer's filtered list from the stored features."""
    cf = require_tables(spark, output_root)["conversation_features"]
    return reports.filter_conversations(cf, intents, pattern)
