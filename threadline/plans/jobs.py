"""Named jobs over a folder of input tables.

Each function takes a session and the folder that holds the input Parquet
tables (``tweets``, ``sentiment_lexicon``, ``entity_gazetteer``,
``questions``, ``summary_replies``) and returns the job's result as a
DataFrame. They chain the operators the same way the whole batch job does.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline import schemas
from threadline.functions import text as tx
from threadline.functions.intent import INTENT_LABELS
from threadline.operators import (cleaning, enrichment, features, generation, learned_intents, reply_trees as trees, reports,
                                  rollups, segments, service, sharing, suggestions, terms, threading)
from threadline.operators import topics as topic_ops
from threadline.operators import vectors
from threadline.session import scratch_path, stage
from threadline.sources import stored
from threadline.sources.tables import read_input


# -- staged intermediate tables ---------------------------------------------
#
# Jobs over the same input folder share their written intermediate tables
# (cleaned messages, turns, features, customers, segments, topics) within a
# session. A table is reused only while the input files it was derived from
# keep their size and modification time.

_STAGED: dict[tuple, DataFrame] = {}

_INPUT_FILES = ["tweets", "sentiment_lexicon", "entity_gazetteer"]


def _fingerprint(spark: SparkSession, root: str) -> tuple:
    """Name, size and modification time of every input file, on any storage that Spark reads."""
    found = []
    for name in _INPUT_FILES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
        storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if storage.exists(path):
            found += [(str(file.getPath()), file.getLen(), file.getModificationTime()) for file in storage.listStatus(path)]
    return tuple(sorted(found))


def _staged(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` written once under the checkpoint folder, reused while the inputs are unchanged."""
    key = (spark.sparkContext.applicationId, name, _fingerprint(spark, root))
    if key not in _STAGED:
        _STAGED[key] = stage(build(), scratch_path(spark, name))
    return _STAGED[key]


def forget_staged() -> None:
    """Drops the reuse of staged tables (the written files stay in the checkpoint folder)."""
    _STAGED.clear()


# -- cleaning -----------------------------------------------------------------

def tweets(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "tweets")


def clean_messages(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_messages(tweets(spark, root))


def scan_first_rows(spark: SparkSession, root: str, n: int = 200_000) -> DataFrame:
    return cleaning.scan_first_rows(tweets(spark, root), n)


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return tweets(spark, root).select(
        "row_seq", "created_at", tx.parse_created_at("created_at").alias("created_at_ts"))


def normalize_inbound(spark: SparkSession, root: str) -> DataFrame:
    return tweets(spark, root).select("row_seq", "inbound", tx.normalize_inbound("inbound").alias("is_inbound"))


def dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedup_messages(tweets(spark, root))


def drop_deleted(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_deleted(cleaning.dedup_messages(tweets(spark, root)))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return tweets(spark, root).select("row_seq", "text", tx.clean_text("text").alias("clean_text"))


def first_link_id(spark: SparkSession, root: str) -> DataFrame:
    return tweets(spark, root).select(
        "row_seq",
        tx.first_link_id("response_tweet_id").alias("reply_id"),
        tx.first_link_id("in_response_to_tweet_id").alias("parent_id"),
    )


def share_export(spark: SparkSession, root: str) -> DataFrame:
    """The export without customer ids, written as a table that the batch job reads like the original."""
    return stage(sharing.share_export(tweets(spark, root)), scratch_path(spark, "shared-export"))


def quarantine_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows with their reason, written once beside the cleaned messages."""
    return _staged(spark, root, "rejected-messages", lambda: cleaning.quarantine_rejected_messages(tweets(spark, root)))


# -- threading ----------------------------------------------------------------

def find_openers(spark: SparkSession, root: str) -> DataFrame:
    return threading.find_openers(clean_messages(spark, root))


def number_conversations(spark: SparkSession, root: str) -> DataFrame:
    return threading.number_conversations(find_openers(spark, root))


def walk_reply_chains(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_table(spark, root)
    numbered = threading.number_conversations(threading.find_openers(clean))
    return threading.walk_reply_chains(clean, numbered)


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned messages, written once."""
    return _staged(spark, root, "clean-messages", lambda: clean_messages(spark, root))


def thread_turns(spark: SparkSession, root: str) -> DataFrame:
    """Flat turns of every kept conversation, written once."""
    def build() -> DataFrame:
        clean = clean_table(spark, root)
        return threading.conversation_turns(clean, walk_reply_chains(spark, root))
    return _staged(spark, root, "turns", build)


def thread_conversations(spark: SparkSession, root: str) -> DataFrame:
    return threading.nest_turns(thread_turns(spark, root))


def conversation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Conversations written as JSON lines, one for each, and read back."""
    path = scratch_path(spark, "conversation-lines")
    stored.write_conversations(thread_conversations(spark, root), path)
    return spark.read.schema(schemas.CONVERSATIONS).json(path)


def scored_turns(spark: SparkSession, root: str) -> DataFrame:
    """Turns with the sentiment of their text."""
    lexicon = enrichment.load_lexicon(read_input(spark, root, "sentiment_lexicon"))
    return thread_turns(spark, root).withColumn("sentiment", enrichment.sentiment_column("text", lexicon))


def conversation_text(spark: SparkSession, root: str) -> DataFrame:
    return features.conversation_text(thread_turns(spark, root))


def conversation_profile(spark: SparkSession, root: str) -> DataFrame:
    return features.conversation_profile(thread_turns(spark, root))


def first_response_time(spark: SparkSession, root: str) -> DataFrame:
    return features.first_response_time(thread_turns(spark, root))


def resolution_time(spark: SparkSession, root: str) -> DataFrame:
    return features.resolution_time(thread_turns(spark, root))


def sentiment_arc(spark: SparkSession, root: str) -> DataFrame:
    return features.sentiment_arc(scored_turns(spark, root))


def conversation_intent(spark: SparkSession, root: str) -> DataFrame:
    return features.conversation_intent(thread_turns(spark, root))


# -- message enrichment -------------------------------------------------------

def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.score_sentiment(clean_messages(spark, root), read_input(spark, root, "sentiment_lexicon"))


def keyword_intent(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.keyword_intent(clean_messages(spark, root))


def tag_entities(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.tag_entities(clean_messages(spark, root), read_input(spark, root, "entity_gazetteer"))


def known_products(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.known_products(clean_messages(spark, root), read_input(spark, root, "entity_gazetteer"))


def order_numbers(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.order_numbers(clean_messages(spark, root))


def extract_entities(spark: SparkSession, root: str) -> DataFrame:
    texts = conversation_text(spark, root)
    return features.extract_entities(texts, read_input(spark, root, "entity_gazetteer"))


# -- conversation features ----------------------------------------------------

def conversation_features(spark: SparkSession, root: str) -> DataFrame:
    gazetteer = enrichment.load_gazetteer(read_input(spark, root, "entity_gazetteer"))
    return features.conversation_features(scored_turns(spark, root), gazetteer)


def features_table(spark: SparkSession, root: str) -> DataFrame:
    """Conversation features, written once to the checkpoint folder and read back."""
    return _staged(spark, root, "conversation-features", lambda: conversation_features(spark, root))


# -- roll-ups -----------------------------------------------------------------

def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return rollups.customer_features(features_table(spark, root))


def agent_features(spark: SparkSession, root: str) -> DataFrame:
    return rollups.agent_features(features_table(spark, root))


def agents_table(spark: SparkSession, root: str) -> DataFrame:
    """Agent features, written once."""
    return _staged(spark, root, "agent-features", lambda: agent_features(spark, root))


def refund_requests(spark: SparkSession, root: str) -> DataFrame:
    return rollups.refund_requests(features_table(spark, root))


def resolution_rate(spark: SparkSession, root: str) -> DataFrame:
    return rollups.resolution_rate(features_table(spark, root))


def escalation_rate(spark: SparkSession, root: str) -> DataFrame:
    return rollups.escalation_rate(features_table(spark, root))


def agent_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return rollups.agent_leaderboard(rollups.agent_features(features_table(spark, root)))


def intent_stats(spark: SparkSession, root: str) -> DataFrame:
    return rollups.intent_stats(features_table(spark, root))


def approx_response_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return rollups.approx_response_time_quantiles(features_table(spark, root))


def approx_distinct_customers_per_agent(spark: SparkSession, root: str) -> DataFrame:
    return rollups.approx_distinct_customers_per_agent(features_table(spark, root))


def weekly_agent_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return rollups.weekly_agent_scorecard(features_table(spark, root))


# -- reports ------------------------------------------------------------------

def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.overview_kpis(features_table(spark, root))


def intent_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.intent_distribution(features_table(spark, root))


def conversation_sentiment_view(spark: SparkSession, root: str) -> DataFrame:
    return reports.conversation_sentiment_view(features_table(spark, root))


def sentiment_by_intent(spark: SparkSession, root: str) -> DataFrame:
    return reports.sentiment_by_intent(features_table(spark, root))


def weekly_intent_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_intent_trend(features_table(spark, root))


def improvement_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.improvement_histogram(features_table(spark, root))


def ending_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return reports.ending_outcomes(features_table(spark, root))


def sentiment_stages(spark: SparkSession, root: str) -> DataFrame:
    return reports.sentiment_stages(features_table(spark, root))


def product_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_sentiment(features_table(spark, root))


def intent_product_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.intent_product_matrix(features_table(spark, root))


def distinct_intents(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_intents(features_table(spark, root))


# Explorer filter used by the named job: refund and cancellation conversations
# of customers whose id ends in 7.
EXPLORER_INTENTS = ["Refund", "Cancellation"]
EXPLORER_PATTERN = "7$"


def filter_conversations(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_conversations(features_table(spark, root), EXPLORER_INTENTS, EXPLORER_PATTERN)


def conversation_detail(spark: SparkSession, root: str, conversation_id: int | None = None) -> DataFrame:
    """Detail of ``conversation_id``, by default the longest conversation (lowest id on ties)."""
    cf = features_table(spark, root)
    if conversation_id is None:
        row = cf.orderBy(F.col("num_messages").desc(), "conversation_id").select("conversation_id").first()
        conversation_id = row[0] if row else -1
    turns = thread_turns(spark, root)
    return reports.conversation_detail(cf, turns, conversation_id)


# -- segments -----------------------------------------------------------------

def customers_table(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root, "customer-features", lambda: rollups.customer_features(features_table(spark, root)))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return segments.standardize_features(customers_table(spark, root))


def fit_segments(spark: SparkSession, root: str) -> DataFrame:
    z = stage(segments.standardize_features(customers_table(spark, root)), scratch_path(spark, "z-features"))
    return segments.fit_segments(z).assignments


def segments_table(spark: SparkSession, root: str) -> DataFrame:
    """Customers with their segment, written once together with the scaling and the centres of the fit."""
    def build() -> DataFrame:
        segmented, fit = segments.customer_segments(customers_table(spark, root))
        _staged(spark, root, "segment-scaling", lambda: fit.scaling)
        _staged(spark, root, "segment-centres", lambda: fit.centres)
        return segmented
    return _staged(spark, root, "customer-segments", build)


def segment_fit(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stored scaling of each feature and the centre of each segment."""
    segments_table(spark, root)
    return tuple(_staged(spark, root, name, lambda: None) for name in ("segment-scaling", "segment-centres"))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments_table(spark, root)


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_profiles(segments_table(spark, root))


def name_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.name_segments(segments.segment_profiles(segments_table(spark, root)))


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_sizes(segments_table(spark, root))


def customer_segment_view(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_segment_view(segments_table(spark, root))


def segment_intent_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_intent_mix(segments_table(spark, root), features_table(spark, root))


# Start of the later period that the named job compares with all before it.
MOVES_SINCE = datetime(2023, 2, 16)


def segment_moves(spark: SparkSession, root: str, cut: datetime = MOVES_SINCE) -> DataFrame:
    return segments.segment_moves(features_table(spark, root), cut)


# -- vectors, topics, retrieval ------------------------------------------------

def embed_texts(spark: SparkSession, root: str) -> DataFrame:
    return vectors.embed_texts(features_table(spark, root))


def build_vector_table(spark: SparkSession, root: str) -> DataFrame:
    table = stage(vectors.vector_table(features_table(spark, root)), scratch_path(spark, "vectors"))
    vectors.check_unit_length(table)
    return table


def topics_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    cf = features_table(spark, root)
    return cf, _staged(spark, root, "topics", lambda: topic_ops.discover_topics(cf))


def discover_topics(spark: SparkSession, root: str) -> DataFrame:
    return topics_table(spark, root)[1]


def topic_keywords(spark: SparkSession, root: str) -> DataFrame:
    cf, topics = topics_table(spark, root)
    return topic_ops.topic_keywords(cf, topics)


def top_topics(spark: SparkSession, root: str) -> DataFrame:
    cf, topics = topics_table(spark, root)
    return topic_ops.top_topics(topics, topic_ops.topic_keywords(cf, topics))


def retrieve_top_k(spark: SparkSession, root: str) -> DataFrame:
    return vectors.retrieve_top_k(read_input(spark, root, "questions"), features_table(spark, root))


def zero_shot_intent(spark: SparkSession, root: str) -> DataFrame:
    openers = features.conversation_intent(thread_turns(spark, root)).select("conversation_id", "opener_text")
    return enrichment.zero_shot_intent(openers, INTENT_LABELS)


# -- summaries ----------------------------------------------------------------

def format_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return generation.format_transcripts(thread_turns(spark, root))


def parse_summary_replies(spark: SparkSession, root: str) -> DataFrame:
    return generation.parse_summary_replies(read_input(spark, root, "summary_replies"))


def summarize_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Parsed summaries joined to their conversations, written once as the summaries table."""
    summaries = generation.summarize_conversations(read_input(spark, root, "summary_replies"),
                                                   thread_turns(spark, root))
    return stage(summaries, scratch_path(spark, "summaries"))


# -- service levels -----------------------------------------------------------

def unanswered_openers_weekly(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_table(spark, root)
    openers = threading.find_openers(clean)
    chains = threading.walk_reply_chains(clean, threading.number_conversations(openers))
    return service.unanswered_openers_weekly(openers, chains)


def agent_handovers(spark: SparkSession, root: str) -> DataFrame:
    return service.agent_handovers(thread_turns(spark, root))


def repeat_contacts(spark: SparkSession, root: str) -> DataFrame:
    return service.repeat_contacts(features_table(spark, root))


def peak_waiting_by_day(spark: SparkSession, root: str) -> DataFrame:
    return service.peak_waiting_by_day(thread_turns(spark, root))


def reply_trees(spark: SparkSession, root: str) -> DataFrame:
    return trees.reply_trees(clean_table(spark, root), thread_turns(spark, root))


def stock_replies(spark: SparkSession, root: str) -> DataFrame:
    return service.stock_replies(scored_turns(spark, root))


def emerging_terms(spark: SparkSession, root: str) -> DataFrame:
    return terms.emerging_terms(clean_table(spark, root))


def learn_intents(spark: SparkSession, root: str) -> DataFrame:
    return learned_intents.learn_intents(thread_turns(spark, root))


def suggest_replies(spark: SparkSession, root: str, model: vectors.EmbeddingModel | None = None) -> DataFrame:
    return suggestions.suggest_replies(clean_table(spark, root), walk_reply_chains(spark, root), scored_turns(spark, root), model)
