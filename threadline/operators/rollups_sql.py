"""Reference SQL (DuckDB dialect) for roll-ups and report queries.

Each statement starts from the conversation feature CTE of
``features_sql`` (entity lists aside, which these queries do not read).
"""

from threadline.operators.features_sql import over_features

CUSTOMER_FEATURES_SQL = over_features("""
SELECT customer_id, count(*) AS conversation_count, avg(final_sentiment) AS avg_sentiment,
  avg(sentiment_improvement) AS avg_sentiment_improvement, avg(num_messages) AS avg_conversation_length,
  avg(first_response_time_sec) AS avg_response_time_sec,
  count(*) FILTER (WHERE final_sentiment < 0) AS negative_conversations,
  count(*) FILTER (WHERE intent = 'Refund') AS refund_requests
FROM conversation_features WHERE customer_id IS NOT NULL GROUP BY customer_id""")

REFUND_REQUESTS_SQL = over_features("""
SELECT customer_id, count(*) FILTER (WHERE intent = 'Refund') AS refund_requests
FROM conversation_features WHERE customer_id IS NOT NULL GROUP BY customer_id""")

_AGENT = """
SELECT agent_id, count(*) AS conversations_handled, avg(first_response_time_sec) AS avg_response_time_sec,
  avg(resolution_time_sec) AS avg_resolution_time_sec, avg(sentiment_improvement) AS avg_sentiment_improvement,
  avg(CASE WHEN final_sentiment >= 0 THEN 1.0 ELSE 0.0 END) AS resolution_rate,
  avg(CASE WHEN sentiment_improvement < 0 THEN 1.0 ELSE 0.0 END) AS escalation_rate
FROM conversation_features WHERE agent_id IS NOT NULL GROUP BY agent_id"""

AGENT_FEATURES_SQL = over_features(_AGENT)
RESOLUTION_RATE_SQL = over_features(f"SELECT agent_id, resolution_rate FROM ({_AGENT})")
ESCALATION_RATE_SQL = over_features(f"SELECT agent_id, escalation_rate FROM ({_AGENT})")
AGENT_LEADERBOARD_SQL = over_features(f"""
SELECT CAST(row_number() OVER (ORDER BY avg_sentiment_improvement DESC, agent_id) AS INTEGER) AS rank,
  agent_id, conversations_handled, avg_response_time_sec, avg_sentiment_improvement, resolution_rate
FROM ({_AGENT})""")

INTENT_STATS_SQL = over_features("""
SELECT CAST(row_number() OVER (ORDER BY avg_final_sentiment, intent) AS INTEGER) AS rank, * FROM (
  SELECT intent, count(*) AS conversations, avg(initial_sentiment) AS avg_initial_sentiment,
    avg(final_sentiment) AS avg_final_sentiment, avg(sentiment_improvement) AS avg_sentiment_improvement,
    avg(resolution_time_sec) AS avg_resolution_time_sec
  FROM conversation_features GROUP BY intent)""")

OVERVIEW_KPIS_SQL = over_features("""
SELECT count(*) AS conversations, avg(final_sentiment) AS avg_final_sentiment,
  avg(first_response_time_sec) / 60.0 AS avg_first_response_min, avg(sentiment_improvement) AS avg_sentiment_improvement
FROM conversation_features""")

INTENT_DISTRIBUTION_SQL = over_features("""
SELECT CAST(row_number() OVER (ORDER BY conversations DESC, intent) AS INTEGER) AS rank, intent, conversations
FROM (SELECT intent, count(*) AS conversations FROM conversation_features GROUP BY intent)""")

CONVERSATION_SENTIMENT_VIEW_SQL = over_features("""
SELECT conversation_id, intent, num_messages, initial_sentiment, final_sentiment FROM conversation_features""")

SENTIMENT_BY_INTENT_SQL = over_features("""
SELECT intent, avg(final_sentiment) AS avg_final_sentiment FROM conversation_features GROUP BY intent""")

_WEEK = "CAST(date_trunc('week', started_at) AS DATE)"

WEEKLY_INTENT_TREND_SQL = over_features(f"""
SELECT week_start, intent, conversations, (
  SELECT count(DISTINCT {_WEEK}) FROM conversation_features WHERE started_at IS NOT NULL) AS distinct_weeks
FROM (SELECT {_WEEK} AS week_start, intent, count(*) AS conversations
      FROM conversation_features WHERE started_at IS NOT NULL GROUP BY 1, 2)""")

IMPROVEMENT_HISTOGRAM_SQL = over_features("""
, stats AS (SELECT min(sentiment_improvement) AS lo, max(sentiment_improvement) AS hi,
                   (max(sentiment_improvement) - min(sentiment_improvement)) / 15 AS w FROM conversation_features),
binned AS (
  SELECT CASE WHEN s.w = 0 THEN 0 ELSE least(CAST(floor((c.sentiment_improvement - s.lo) / s.w) AS INTEGER), 14) END AS bin
  FROM conversation_features c, stats s)
SELECT CAST(b.bin AS INTEGER) AS bin, s.lo + b.bin * s.w AS lower, s.lo + b.bin * s.w + s.w AS upper,
  (SELECT count(*) FROM binned x WHERE x.bin = b.bin) AS conversations
FROM range(15) AS b(bin), stats s WHERE s.lo IS NOT NULL""")

ENDING_OUTCOMES_SQL = over_features("""
SELECT CASE WHEN final_sentiment >= 0 THEN 'Positive' ELSE 'Negative' END AS outcome, count(*) AS conversations
FROM conversation_features GROUP BY 1""")

SENTIMENT_STAGES_SQL = over_features("""
SELECT conversation_id, intent, 'initial_sentiment' AS stage, initial_sentiment AS sentiment FROM conversation_features
UNION ALL
SELECT conversation_id, intent, 'final_sentiment', final_sentiment FROM conversation_features""")

DISTINCT_INTENTS_SQL = over_features("""
SELECT CAST(row_number() OVER (ORDER BY intent) AS INTEGER) AS rank, intent
FROM (SELECT DISTINCT intent FROM conversation_features)""")

WEEKLY_AGENT_SCORECARD_SQL = over_features(f"""
SELECT agent_id, {_WEEK} AS week_start, count(*) AS conversations,
  avg(first_response_time_sec) AS avg_response_time_sec, avg(resolution_time_sec) AS avg_resolution_time_sec,
  avg(CASE WHEN final_sentiment >= 0 THEN 1.0 ELSE 0.0 END) AS resolution_rate,
  avg(CASE WHEN sentiment_improvement < 0 THEN 1.0 ELSE 0.0 END) AS escalation_rate
FROM conversation_features WHERE agent_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2""")

APPROX_DISTINCT_CUSTOMERS_PER_AGENT_SQL = over_features(f"""
SELECT agent_id, {_WEEK} AS week_start, count(*) AS conversations, count(DISTINCT customer_id) AS customers
FROM conversation_features
WHERE agent_id IS NOT NULL AND started_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2""")

FILTER_CONVERSATIONS_SQL = over_features("""
SELECT conversation_id, customer_id, agent_id, intent, final_sentiment, started_at FROM conversation_features
WHERE intent IN ('Refund', 'Cancellation') AND regexp_matches(customer_id, '7$', 'i')""")
