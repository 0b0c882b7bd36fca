"""Reference SQL (DuckDB dialect) for the cleaning jobs.

These state the cleaning rules independently of the Spark code, row by row,
over a view named ``tweets``; the tests compare the Spark jobs with them.
"""

WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
NON_WS = r"[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

MISSING_TOKENS_SQL = ", ".join(
    "'" + t.replace("'", "''") + "'" for t in [
        "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL", "None",
        "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
    ]
)


def clean_text_sql(col: str) -> str:
    t = f"regexp_replace({col}, 'https?://{NON_WS}+', '', 'g')"
    t = f"regexp_replace({t}, '@[\\p{{L}}\\p{{N}}_]+', '', 'g')"
    t = f"regexp_replace({t}, '{WS}+', ' ', 'g')"
    return f"trim({t})"


def parse_time_sql(col: str) -> str:
    native = "[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}"
    iso = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?"
    return (
        f"CASE WHEN regexp_full_match({col}, '{native}') "
        f"THEN (try_strptime(substr({col}, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') "
        f"WHEN regexp_full_match({col}, '{iso}') "
        f"THEN try_strptime(substr({col}, 1, 10) || ' ' || substr({col}, 12, 8), '%Y-%m-%d %H:%M:%S') END"
    )


def inbound_sql(col: str) -> str:
    return f"coalesce(lower({col}) IN ('true', '1'), false)"


def link_id_sql(col: str) -> str:
    whole = f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"
    first = f"regexp_replace(split_part({whole}, ',', 1), '^{WS}+|{WS}+$', '', 'g')"
    int_part = f"regexp_extract({first}, '^([+-]?[0-9]*)', 1)"
    return (
        f"CASE WHEN {whole} IS NULL OR {whole} = '' OR lower({whole}) = 'nan' THEN NULL "
        f"WHEN regexp_full_match({first}, '[+-]?[0-9]+') THEN TRY_CAST({first} AS BIGINT) "
        f"WHEN regexp_full_match({first}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)') "
        f"THEN TRY_CAST(CASE WHEN {int_part} IN ('', '+', '-') THEN '0' ELSE {int_part} END AS BIGINT) END"
    )


DELETED_SQL = "(lower(text) LIKE '%tweet is unavailable%' OR lower(text) LIKE '%tweet you shared is no longer available%')"

DEDUP_MESSAGES_CTE = """
dedup_messages AS (
  SELECT tweet_id, author_id, inbound, created_at, text, response_tweet_id, in_response_to_tweet_id, row_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY row_seq) AS copy_no
        FROM tweets WHERE tweet_id IS NOT NULL)
  WHERE copy_no = 1
)"""

DROP_DELETED_CTE = f"""
drop_deleted AS (
  SELECT * FROM dedup_messages
  WHERE text IS NOT NULL AND text NOT IN ({MISSING_TOKENS_SQL}) AND NOT coalesce({DELETED_SQL}, false)
)"""

CLEAN_MESSAGES_CTE = DEDUP_MESSAGES_CTE + "," + DROP_DELETED_CTE + f""",
clean_messages AS (
  SELECT tweet_id, author_id, {inbound_sql('inbound')} AS inbound, {parse_time_sql('created_at')} AS created_at,
         text, response_tweet_id, in_response_to_tweet_id, row_seq, {clean_text_sql('text')} AS clean_text
  FROM drop_deleted
  WHERE length({clean_text_sql('text')}) > 0
)"""

CLEAN_MESSAGES_SQL = "WITH " + CLEAN_MESSAGES_CTE + "\nSELECT * FROM clean_messages"
DEDUP_MESSAGES_SQL = "WITH " + DEDUP_MESSAGES_CTE + "\nSELECT * FROM dedup_messages"
DROP_DELETED_SQL = "WITH " + DEDUP_MESSAGES_CTE + "," + DROP_DELETED_CTE + "\nSELECT * FROM drop_deleted"

CLEAN_TEXT_SQL = f"SELECT row_seq, text, {clean_text_sql('text')} AS clean_text FROM tweets"
PARSE_TIMESTAMPS_SQL = f"SELECT row_seq, created_at, {parse_time_sql('created_at')} AS created_at_ts FROM tweets"
NORMALIZE_INBOUND_SQL = f"SELECT row_seq, inbound, {inbound_sql('inbound')} AS is_inbound FROM tweets"
FIRST_LINK_ID_SQL = (
    f"SELECT row_seq, {link_id_sql('response_tweet_id')} AS reply_id, "
    f"{link_id_sql('in_response_to_tweet_id')} AS parent_id FROM tweets"
)

SCAN_FIRST_ROWS_SQL = "SELECT * FROM tweets ORDER BY row_seq LIMIT 200000"

QUARANTINE_REJECTED_MESSAGES_SQL = f"""
SELECT row_seq, tweet_id, reason, text FROM (
  SELECT t.*,
    CASE WHEN tweet_id IS NULL THEN 'null_id'
         WHEN row_seq > min(row_seq) OVER (PARTITION BY tweet_id) THEN 'later_copy'
         WHEN text IS NULL OR text IN ({MISSING_TOKENS_SQL}) THEN 'missing_text'
         WHEN {DELETED_SQL} THEN 'deleted_marker'
         WHEN length({clean_text_sql('text')}) = 0 THEN 'empty_after_cleaning'
    END AS reason
  FROM tweets t
) WHERE reason IS NOT NULL
"""
