"""The Spark jobs against their reference SQL (DuckDB) on the small and the odd tables."""

import datetime
import math
import os

import duckdb
import pytest

from threadline.functions import text as tx
from threadline.operators import cleaning, enrichment, features, reports, rollups, service, terms, threading
from threadline.operators import cleaning_sql as C
from threadline.operators import features_sql as FS
from threadline.operators import rollups_sql as R
from threadline.operators import service_sql as S
from threadline.plans import jobs
from threadline.session import scratch_path, stage
from threadline.sources.tables import read_input

TABLES = ["tweets", "sentiment_lexicon", "entity_gazetteer", "questions", "summary_replies"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def sql_rows(con, sql, columns):
    cols = ", ".join(f'"{c}"' for c in columns)
    return sorted((tuple(norm(x) for x in r) for r in con.sql(f"SELECT {cols} FROM ({sql})").fetchall()),
                  key=sort_key)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


class Prepared:
    def __init__(self, spark, folder):
        self.con = duckdb.connect()
        self.con.sql("SET TimeZone='UTC'")
        for t in TABLES:
            self.con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
        self.tweets = read_input(spark, folder, "tweets")
        lexicon = enrichment.load_lexicon(read_input(spark, folder, "sentiment_lexicon"))
        gazetteer = enrichment.load_gazetteer(read_input(spark, folder, "entity_gazetteer"))
        clean = cleaning.clean_messages(self.tweets)
        scored = clean.withColumn("sentiment", enrichment.sentiment_column("clean_text", lexicon))
        self.clean = stage(scored, scratch_path(spark, "test-clean"))
        numbered = threading.number_conversations(threading.find_openers(self.clean))
        self.numbered = stage(numbered, scratch_path(spark, "test-numbered"))
        self.chains = stage(threading.walk_reply_chains(self.clean, self.numbered), scratch_path(spark, "test-chains"))
        self.turns = stage(threading.conversation_turns(self.clean, self.chains, self.clean),
                           scratch_path(spark, "test-turns"))
        self.cf = stage(features.conversation_features(self.turns, gazetteer), scratch_path(spark, "test-cf"))


_CACHE = {}


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def prepared(request, spark, data_dir):
    if request.param not in _CACHE:
        _CACHE[request.param] = Prepared(spark, os.path.join(data_dir, request.param))
    return _CACHE[request.param]


def check(p, df, sql):
    got, want = rows_of(df), sql_rows(p.con, sql, df.columns)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not same(g, w)]
    assert not bad, bad[:3]


def test_cleaning(prepared):
    p, tw = prepared, prepared.tweets
    check(p, cleaning.clean_messages(tw), C.CLEAN_MESSAGES_SQL)
    check(p, cleaning.dedup_messages(tw), C.DEDUP_MESSAGES_SQL)
    check(p, cleaning.drop_deleted(cleaning.dedup_messages(tw)), C.DROP_DELETED_SQL)
    check(p, cleaning.quarantine_rejected_messages(tw), C.QUARANTINE_REJECTED_MESSAGES_SQL)
    check(p, tw.select("row_seq", "text", tx.clean_text("text").alias("clean_text")), C.CLEAN_TEXT_SQL)
    check(p, tw.select("row_seq", "created_at", tx.parse_created_at("created_at").alias("created_at_ts")),
          C.PARSE_TIMESTAMPS_SQL)
    check(p, tw.select("row_seq", tx.first_link_id("response_tweet_id").alias("reply_id"),
                       tx.first_link_id("in_response_to_tweet_id").alias("parent_id")),
          C.FIRST_LINK_ID_SQL)


def test_sentiment_and_intent(prepared):
    p = prepared
    check(p, p.clean.select("tweet_id", "sentiment"), FS.SCORE_SENTIMENT_SQL)
    check(p, enrichment.keyword_intent(p.clean), FS.KEYWORD_INTENT_SQL)


def test_threading(prepared):
    p = prepared
    check(p, threading.find_openers(p.clean), FS.FIND_OPENERS_SQL)
    check(p, p.numbered, FS.NUMBER_CONVERSATIONS_SQL)
    check(p, p.chains, FS.WALK_REPLY_CHAINS_SQL)
    check(p, p.turns, FS.SCORED_TURNS_SQL)


def test_service_levels(prepared):
    p = prepared
    openers = threading.find_openers(p.clean)
    check(p, service.unanswered_openers_weekly(openers, p.chains), FS.UNANSWERED_OPENERS_WEEKLY_SQL)
    check(p, service.agent_handovers(p.turns), FS.AGENT_HANDOVERS_SQL)
    check(p, service.repeat_contacts(p.cf), S.REPEAT_CONTACTS_SQL)
    check(p, service.stock_replies(p.turns), S.STOCK_REPLIES_SQL)
    check(p, service.peak_waiting_by_day(p.turns), S.PEAK_WAITING_BY_DAY_SQL)


def test_emerging_terms(prepared):
    check(prepared, terms.emerging_terms(prepared.clean), S.EMERGING_TERMS_SQL)


def test_conversation_parts(prepared):
    p, t = prepared, prepared.turns
    check(p, features.conversation_text(t), FS.CONVERSATION_TEXT_SQL)
    check(p, features.conversation_profile(t), FS.CONVERSATION_PROFILE_SQL)
    check(p, features.first_response_time(t), FS.FIRST_RESPONSE_TIME_SQL)
    check(p, features.resolution_time(t), FS.RESOLUTION_TIME_SQL)
    check(p, features.conversation_intent(t), FS.CONVERSATION_INTENT_SQL)
    check(p, features.sentiment_arc(t), FS.SENTIMENT_ARC_SQL)


ROLLUPS = [
    ("customer_features", rollups.customer_features),
    ("agent_features", rollups.agent_features),
    ("refund_requests", rollups.refund_requests),
    ("resolution_rate", rollups.resolution_rate),
    ("escalation_rate", rollups.escalation_rate),
    ("agent_leaderboard", lambda cf: rollups.agent_leaderboard(rollups.agent_features(cf))),
    ("intent_stats", rollups.intent_stats),
    ("weekly_agent_scorecard", rollups.weekly_agent_scorecard),
    ("approx_distinct_customers_per_agent", rollups.approx_distinct_customers_per_agent),
    ("overview_kpis", reports.overview_kpis),
    ("intent_distribution", reports.intent_distribution),
    ("conversation_sentiment_view", reports.conversation_sentiment_view),
    ("sentiment_by_intent", reports.sentiment_by_intent),
    ("weekly_intent_trend", reports.weekly_intent_trend),
    ("improvement_histogram", reports.improvement_histogram),
    ("ending_outcomes", reports.ending_outcomes),
    ("sentiment_stages", reports.sentiment_stages),
    ("distinct_intents", reports.distinct_intents),
    ("filter_conversations", lambda cf: reports.filter_conversations(cf, jobs.EXPLORER_INTENTS, jobs.EXPLORER_PATTERN)),
]


@pytest.mark.parametrize("name,op", ROLLUPS, ids=[n for n, _ in ROLLUPS])
def test_rollups_and_reports(prepared, name, op):
    check(prepared, op(prepared.cf), getattr(R, name.upper() + "_SQL"))
