"""Reference SQL (DuckDB dialect) for threading, sentiment and conversation features.

The reply walk is a plain ``WITH RECURSIVE`` that carries the visited path,
the most direct statement of the stop-at-first-repeat rule. Queries read the
views ``tweets`` and ``sentiment_lexicon``.
"""

from threadline.operators.cleaning_sql import CLEAN_MESSAGES_CTE, link_id_sql

THREAD_CTE = CLEAN_MESSAGES_CTE + f""",
links AS (
  SELECT *, {link_id_sql('response_tweet_id')} AS reply_id,
         {link_id_sql('in_response_to_tweet_id')} AS parent_id
  FROM clean_messages
),
openers AS (
  SELECT tweet_id, author_id, created_at, row_seq FROM links WHERE inbound AND parent_id IS NULL
),
numbered AS (
  SELECT tweet_id, row_number() OVER (ORDER BY created_at NULLS LAST, row_seq) AS conversation_id FROM openers
),
next_links AS (
  SELECT tweet_id AS x, reply_id AS y FROM links
  WHERE reply_id IN (SELECT tweet_id FROM clean_messages)
),
walk AS (
  SELECT conversation_id, 0 AS turn_index, tweet_id, [tweet_id] AS path FROM numbered
  UNION ALL
  SELECT w.conversation_id, w.turn_index + 1, n.y, list_append(w.path, n.y)
  FROM walk w JOIN next_links n ON n.x = w.tweet_id
  WHERE NOT list_contains(w.path, n.y)
),
chains AS (SELECT conversation_id, turn_index, tweet_id FROM walk),
turns AS (
  SELECT c.conversation_id, c.turn_index, c.tweet_id,
         CASE WHEN m.inbound THEN 'customer' ELSE 'agent' END AS speaker,
         m.author_id, m.clean_text AS text, m.created_at
  FROM chains c JOIN clean_messages m ON m.tweet_id = c.tweet_id
  WHERE c.conversation_id IN (SELECT conversation_id FROM chains WHERE turn_index = 1)
)"""


def sentiment_cte(source: str, key: str, text: str) -> str:
    """CTE ``scores(key, sentiment)`` over ``source`` rows keyed by ``key``."""
    pattern = "[\\p{L}\\p{Nd}'']+"
    caps = "[\\p{Nd}'']*(\\p{Lu}[\\p{Nd}'']*){2,}"
    return f"""
s_src AS (
  SELECT {key} AS k, {text} AS txt, regexp_extract_all(coalesce({text}, ''), '{pattern}') AS toks FROM {source}
),
s_tok AS (
  SELECT k, txt, i, toks[i] AS tok, lower(toks[i]) AS lower_tok
  FROM s_src, unnest(range(1, len(toks) + 1)) AS r(i)
),
s_ctx AS (
  SELECT t.*, l.valence,
    regexp_full_match(tok, '{caps}') AS caps,
    coalesce(regexp_matches(txt, '\\p{{Ll}}'), false) AS has_lower,
    min(CASE WHEN lower_tok = 'but' THEN i END) OVER (PARTITION BY k) AS but_pos,
    lag(lower_tok, 1) OVER w AS p1, lag(lower_tok, 2) OVER w AS p2, lag(lower_tok, 3) OVER w AS p3
  FROM s_tok t LEFT JOIN sentiment_lexicon l ON l.term = t.lower_tok
  WINDOW w AS (PARTITION BY k ORDER BY i)
),
s_adj AS (
  SELECT k, valence IS NOT NULL AS hit,
    CAST(CASE WHEN has_lower AND caps THEN valence + sign(valence) * 0.733 ELSE valence END AS DECIMAL(38, 9)) AS v1,
    (coalesce(p1 IN ('not', 'no', 'never', 'cannot') OR p1 LIKE '%n''t', false)
     OR coalesce(p2 IN ('not', 'no', 'never', 'cannot') OR p2 LIKE '%n''t', false)
     OR coalesce(p3 IN ('not', 'no', 'never', 'cannot') OR p3 LIKE '%n''t', false)) AS negated,
    but_pos, i
  FROM s_ctx
),
s_sum AS (
  SELECT k, bool_or(hit) AS any_hit,
    CAST(sum(CASE WHEN but_pos IS NULL OR i = but_pos THEN 1.0 WHEN i < but_pos THEN 0.5 ELSE 1.5 END
             * CASE WHEN negated THEN v1 * -0.74 ELSE v1 END) AS DOUBLE) AS s
  FROM s_adj GROUP BY k
),
scores AS (
  SELECT src.k AS {key},
    CASE WHEN coalesce(ss.any_hit, false) = false THEN 0.0
         ELSE round(s2 / sqrt(s2 * s2 + 15), 4) END AS sentiment
  FROM s_src src LEFT JOIN (
    SELECT s_sum.*, CASE WHEN s <> 0 THEN s + sign(s) * 0.292 * least(length(x.txt) - length(replace(x.txt, '!', '')), 4)
                         ELSE s END AS s2
    FROM s_sum JOIN s_src x ON x.k = s_sum.k
  ) ss ON ss.k = src.k
)"""


SCORE_SENTIMENT_SQL = (
    "WITH " + CLEAN_MESSAGES_CTE + "," + sentiment_cte("clean_messages", "tweet_id", "clean_text")
    + "\nSELECT tweet_id, sentiment FROM scores"
)

INTENT_CASE = """CASE
  WHEN lower(t) LIKE '%refund%' OR lower(t) LIKE '%money back%' OR lower(t) LIKE '%reimburse%' THEN 'Refund'
  WHEN lower(t) LIKE '%hasn''t arrived%' OR lower(t) LIKE '%not arrived%' OR lower(t) LIKE '%delayed%'
    OR lower(t) LIKE '%late delivery%' OR lower(t) LIKE '%still waiting%' OR lower(t) LIKE '%shipping%' THEN 'Delivery Delay'
  WHEN lower(t) LIKE '%payment failed%' OR lower(t) LIKE '%charged twice%' OR lower(t) LIKE '%deducted%'
    OR lower(t) LIKE '%duplicate charge%' OR lower(t) LIKE '%declined%' THEN 'Payment Failure'
  WHEN lower(t) LIKE '%cancel%' THEN 'Cancellation'
  WHEN lower(t) LIKE '%crash%' OR lower(t) LIKE '%bug%' OR lower(t) LIKE '%not working%'
    OR lower(t) LIKE '%error%' OR lower(t) LIKE '%broken%' THEN 'Technical Issue'
  WHEN lower(t) LIKE '%subscription%' OR lower(t) LIKE '%renew%' OR lower(t) LIKE '%plan%'
    OR lower(t) LIKE '%membership%' THEN 'Subscription'
  WHEN lower(t) LIKE '%log in%' OR lower(t) LIKE '%login%' OR lower(t) LIKE '%can''t access%' OR lower(t) LIKE '%otp%'
    OR lower(t) LIKE '%password%' OR lower(t) LIKE '%locked out%' OR lower(t) LIKE '%suspended%' THEN 'Account Access'
  ELSE 'Other' END"""


def intent_sql(col: str) -> str:
    return "(" + INTENT_CASE.replace("lower(t)", f"lower({col})") + ")"


KEYWORD_INTENT_SQL = (
    "WITH " + CLEAN_MESSAGES_CTE + f"\nSELECT tweet_id, {intent_sql('clean_text')} AS intent FROM clean_messages"
)

FIND_OPENERS_SQL = "WITH RECURSIVE " + THREAD_CTE + "\nSELECT * FROM openers"
NUMBER_CONVERSATIONS_SQL = "WITH RECURSIVE " + THREAD_CTE + "\nSELECT tweet_id, conversation_id FROM numbered"
WALK_REPLY_CHAINS_SQL = (
    "WITH RECURSIVE " + THREAD_CTE + "\nSELECT conversation_id, CAST(turn_index AS INTEGER) AS turn_index, tweet_id FROM chains"
)

READ_CONVERSATIONS_SQL = "WITH RECURSIVE " + THREAD_CTE + """
SELECT conversation_id, CAST(turn_index AS INTEGER) AS turn_index, tweet_id, speaker, author_id, text, created_at
FROM turns"""

CONVERSATION_TEXT_SQL = "WITH RECURSIVE " + THREAD_CTE + """
SELECT conversation_id, string_agg(text, ' ' ORDER BY turn_index) AS full_text FROM turns GROUP BY conversation_id"""

_PAIRS = """
paired AS (
  SELECT *, lead(speaker) OVER w AS next_speaker, lead(created_at) OVER w AS next_time
  FROM turns WINDOW w AS (PARTITION BY conversation_id ORDER BY turn_index)
)"""

PROFILE_COLUMNS = """
  list(created_at ORDER BY turn_index)[1] AS started_at,
  (list(author_id ORDER BY turn_index) FILTER (WHERE speaker = 'customer'))[1] AS customer_id,
  (list(author_id ORDER BY turn_index) FILTER (WHERE speaker = 'agent'))[1] AS agent_id,
  count(*) AS num_messages,
  count(*) FILTER (WHERE speaker = 'customer') AS num_customer_messages,
  count(*) FILTER (WHERE speaker = 'agent') AS num_agent_messages,
  avg(length(text)) AS avg_message_length"""

TIMING_COLUMNS = """
  (list(epoch_us(next_time) - epoch_us(created_at) ORDER BY turn_index)
     FILTER (WHERE speaker = 'customer' AND next_speaker = 'agent'))[1] / 1e6 AS first_response_time_sec,
  (list(epoch_us(created_at) ORDER BY turn_index DESC)[1] - list(epoch_us(created_at) ORDER BY turn_index)[1]) / 1e6
    AS resolution_time_sec"""

CONVERSATION_PROFILE_SQL = "WITH RECURSIVE " + THREAD_CTE + f"""
SELECT conversation_id, {PROFILE_COLUMNS} FROM turns GROUP BY conversation_id"""

FIRST_RESPONSE_TIME_SQL = "WITH RECURSIVE " + THREAD_CTE + "," + _PAIRS + """
SELECT conversation_id,
  (list(epoch_us(next_time) - epoch_us(created_at) ORDER BY turn_index)
     FILTER (WHERE speaker = 'customer' AND next_speaker = 'agent'))[1] / 1e6 AS first_response_time_sec
FROM paired GROUP BY conversation_id"""

RESOLUTION_TIME_SQL = "WITH RECURSIVE " + THREAD_CTE + """
SELECT conversation_id,
  (list(epoch_us(created_at) ORDER BY turn_index DESC)[1] - list(epoch_us(created_at) ORDER BY turn_index)[1]) / 1e6
    AS resolution_time_sec
FROM turns GROUP BY conversation_id"""

CONVERSATION_INTENT_SQL = "WITH RECURSIVE " + THREAD_CTE + f"""
SELECT conversation_id, opener_text, {intent_sql('opener_text')} AS intent FROM (
  SELECT conversation_id,
    coalesce((list(text ORDER BY turn_index) FILTER (WHERE speaker = 'customer'))[1], '') AS opener_text
  FROM turns GROUP BY conversation_id)"""

SCORED_TURNS_CTE = THREAD_CTE + "," + sentiment_cte("clean_messages", "tweet_id", "clean_text") + """,
scored_turns AS (
  SELECT t.*, s.sentiment FROM turns t JOIN scores s ON s.tweet_id = t.tweet_id
)"""

SCORED_TURNS_SQL = "WITH RECURSIVE " + SCORED_TURNS_CTE + "\nSELECT * FROM scored_turns"

ARC_COLUMNS = """
  coalesce((list(sentiment ORDER BY turn_index) FILTER (WHERE speaker = 'customer'))[1], 0.0) AS initial_sentiment,
  coalesce((list(sentiment ORDER BY turn_index DESC) FILTER (WHERE speaker = 'customer'))[1], 0.0) AS final_sentiment"""

SENTIMENT_ARC_SQL = "WITH RECURSIVE " + SCORED_TURNS_CTE + f"""
SELECT conversation_id, initial_sentiment, final_sentiment, final_sentiment - initial_sentiment AS sentiment_improvement
FROM (SELECT conversation_id, {ARC_COLUMNS} FROM scored_turns GROUP BY conversation_id)"""

# Conversation features without the three entity lists, which the roll-ups
# never read; each roll-up's reference SQL starts from this CTE.
FEATURES_CTE = SCORED_TURNS_CTE + "," + _PAIRS.replace("FROM turns", "FROM scored_turns") + f""",
conv AS (
  SELECT conversation_id, {PROFILE_COLUMNS}, {TIMING_COLUMNS}, {ARC_COLUMNS},
    coalesce((list(text ORDER BY turn_index) FILTER (WHERE speaker = 'customer'))[1], '') AS opener_text,
    string_agg(text, ' ' ORDER BY turn_index) AS full_text
  FROM paired GROUP BY conversation_id
),
conversation_features AS (
  SELECT conversation_id, started_at, customer_id, agent_id, num_messages, num_customer_messages,
    num_agent_messages, avg_message_length, first_response_time_sec, resolution_time_sec,
    initial_sentiment, final_sentiment, final_sentiment - initial_sentiment AS sentiment_improvement,
    {intent_sql('opener_text')} AS intent, full_text
  FROM conv
)"""


def over_features(select: str) -> str:
    return "WITH RECURSIVE " + FEATURES_CTE + "\n" + select


UNANSWERED_OPENERS_WEEKLY_SQL = "WITH RECURSIVE " + THREAD_CTE + """
SELECT week_start, openers, unanswered, unanswered / openers AS unanswered_share FROM (
  SELECT CAST(date_trunc('week', o.created_at) AS DATE) AS week_start, count(*) AS openers,
    count(*) FILTER (WHERE n.conversation_id NOT IN (SELECT conversation_id FROM chains WHERE turn_index = 1))
      AS unanswered
  FROM numbered n JOIN openers o ON o.tweet_id = n.tweet_id
  WHERE o.created_at IS NOT NULL GROUP BY 1)"""

AGENT_HANDOVERS_SQL = "WITH RECURSIVE " + THREAD_CTE + """
SELECT agent_id, count(*) AS conversations, count(*) FILTER (WHERE handles > 1) AS handed_over,
  count(*) FILTER (WHERE handles > 1) / count(*) AS handover_rate
FROM (SELECT conversation_id, (list(author_id ORDER BY turn_index))[1] AS agent_id,
        count(DISTINCT author_id) AS handles
      FROM turns WHERE speaker = 'agent' GROUP BY conversation_id)
GROUP BY agent_id"""
