"""Reference SQL (DuckDB dialect) for reply trees, repeated contacts, waiting customers, late replies and emerging terms.

Each states its result directly: trees by walking down from their roots,
repeated contacts and waiting customers by comparing pairs.
"""

from threadline.operators.features_sql import SCORED_TURNS_CTE, THREAD_CTE, over_features

REPLY_TREES_SQL = "WITH RECURSIVE " + THREAD_CTE + """,
parents AS (
  SELECT tweet_id, inbound, parent_id,
         CASE WHEN parent_id IN (SELECT tweet_id FROM clean_messages) THEN parent_id END AS parent
  FROM links
),
tree AS (
  SELECT tweet_id, tweet_id AS root_tweet_id, 0 AS depth FROM parents WHERE parent IS NULL
  UNION ALL
  SELECT p.tweet_id, t.root_tweet_id, t.depth + 1 FROM tree t JOIN parents p ON p.parent = t.tweet_id
)
SELECT m.tweet_id, t.root_tweet_id, t.depth,
  CASE WHEN t.tweet_id IS NULL THEN 'cycle' WHEN r.parent_id IS NOT NULL THEN 'parent_missing'
       WHEN r.inbound THEN 'customer' ELSE 'support' END AS root_kind,
  CASE WHEN t.tweet_id IS NOT NULL THEN count(*) OVER (PARTITION BY t.root_tweet_id) END AS tree_size,
  m.tweet_id IN (SELECT tweet_id FROM turns) AS in_conversation
FROM parents m LEFT JOIN tree t ON t.tweet_id = m.tweet_id LEFT JOIN parents r ON r.tweet_id = t.root_tweet_id"""

REPEAT_CONTACTS_SQL = over_features("""
SELECT agent_id, intent, count(*) AS conversations, count(*) FILTER (WHERE again) AS repeated,
  count(*) FILTER (WHERE again) / count(*) AS repeat_rate
FROM (
  SELECT agent_id, intent, EXISTS (
    SELECT 1 FROM conversation_features l
    WHERE l.customer_id = c.customer_id AND l.intent = c.intent
      AND l.started_at > c.started_at AND l.started_at <= c.started_at + INTERVAL 168 HOURS) AS again
  FROM conversation_features c
  WHERE agent_id IS NOT NULL AND customer_id IS NOT NULL AND started_at IS NOT NULL
) GROUP BY agent_id, intent""")

PEAK_WAITING_BY_DAY_SQL = "WITH RECURSIVE " + THREAD_CTE + """,
asked AS (
  SELECT *, lag(speaker) OVER (PARTITION BY conversation_id ORDER BY turn_index) AS before FROM turns
),
waits AS (
  SELECT DISTINCT a.tweet_id AS asked_id, r.tweet_id AS reply_id, r.author_id AS agent_id,
         a.created_at AS start_time, r.created_at AS end_time
  FROM asked a JOIN turns r ON r.conversation_id = a.conversation_id AND r.turn_index = (
    SELECT min(n.turn_index) FROM turns n
    WHERE n.conversation_id = a.conversation_id AND n.turn_index > a.turn_index AND n.speaker = 'agent')
  WHERE a.speaker = 'customer' AND a.before IS DISTINCT FROM 'customer' AND r.created_at > a.created_at
),
counted AS (
  SELECT agent_id, start_time, (
    SELECT count(*) FROM waits o
    WHERE o.agent_id = w.agent_id AND o.start_time <= w.start_time AND o.end_time > w.start_time) AS waiting
  FROM waits w
)
SELECT agent_id, CAST(start_time AS DATE) AS day, count(*) AS waits, max(waiting) AS peak_waiting
FROM counted GROUP BY 1, 2"""

STOCK_REPLIES_SQL = "WITH RECURSIVE " + SCORED_TURNS_CTE + """
SELECT template, count(*) AS uses, count(DISTINCT author_id) AS agents,
  CAST(sum(change) AS DOUBLE) / count(*) AS avg_sentiment_change
FROM (
  SELECT regexp_replace(a.text, '[0-9]+', '#', 'g') AS template, a.author_id,
         CAST(n.sentiment AS DECIMAL(9, 4)) - CAST(p.sentiment AS DECIMAL(9, 4)) AS change
  FROM scored_turns a
  JOIN scored_turns p ON p.conversation_id = a.conversation_id AND p.turn_index = a.turn_index - 1
  JOIN scored_turns n ON n.conversation_id = a.conversation_id AND n.turn_index = a.turn_index + 1
  WHERE a.speaker = 'agent' AND p.speaker = 'customer' AND n.speaker = 'customer')
GROUP BY template HAVING count(*) > 1"""

LATE_REPLIES_SQL = "WITH RECURSIVE " + THREAD_CTE + """
SELECT tweet_id, customer_id, asked_at + INTERVAL 60 MINUTES AS alert_at, replied_at FROM (
  SELECT o.tweet_id, o.author_id AS customer_id, o.created_at AS asked_at,
         (SELECT min(r.created_at) FROM links r WHERE NOT r.inbound AND r.parent_id = o.tweet_id) AS replied_at
  FROM openers o WHERE o.created_at IS NOT NULL)
WHERE replied_at IS NULL OR replied_at > asked_at + INTERVAL 60 MINUTES"""

EMERGING_TERMS_SQL = "WITH RECURSIVE " + THREAD_CTE + r""",
asked AS (
  SELECT o.tweet_id, CAST(date_trunc('week', o.created_at) AS DATE) AS week_start, m.clean_text
  FROM openers o JOIN clean_messages m ON m.tweet_id = o.tweet_id WHERE o.created_at IS NOT NULL
),
said AS (
  SELECT DISTINCT tweet_id, week_start, lower(run) AS term
  FROM (SELECT tweet_id, week_start, unnest(regexp_extract_all(clean_text, '[\p{L}'']+')) AS run FROM asked)
  WHERE regexp_matches(run, '\p{L}')
),
weeks AS (
  SELECT w.week_start, count(*) AS n, (SELECT count(*) FROM asked e WHERE e.week_start < w.week_start) AS m
  FROM asked w GROUP BY w.week_start
),
counted AS (
  SELECT week_start, term, count(*) AS a FROM said GROUP BY ALL
),
compared AS (
  SELECT c.*, w.n, w.m, coalesce((SELECT sum(e.a) FROM counted e WHERE e.term = c.term AND e.week_start < c.week_start), 0) AS b
  FROM counted c JOIN weeks w ON w.week_start = c.week_start WHERE w.m > 0
),
scored AS (
  SELECT *, 2 * (a * ln(a / (n * ((a + b) / (n + m)))) + CASE WHEN b > 0 THEN b * ln(b / (m * ((a + b) / (n + m)))) ELSE 0 END) AS score
  FROM compared WHERE a * m > b * n
)
SELECT week_start, rank, term, a AS messages, CAST(b AS BIGINT) AS earlier_messages, score
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank FROM scored)
WHERE rank <= 20"""
