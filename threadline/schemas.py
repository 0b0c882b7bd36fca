"""Declared schemas of the input and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_MESSAGE_COLUMNS = [
    "tweet_id", "author_id", "inbound", "created_at", "text",
    "response_tweet_id", "in_response_to_tweet_id",
]

# The export as stored: ids as integers, everything else as text.
TWEETS = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("inbound", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("response_tweet_id", T.StringType()),
    T.StructField("in_response_to_tweet_id", T.StringType()),
    T.StructField("row_seq", T.LongType()),
])

CLEAN_MESSAGES = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("inbound", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("response_tweet_id", T.StringType()),
    T.StructField("in_response_to_tweet_id", T.StringType()),
    T.StructField("row_seq", T.LongType()),
    T.StructField("clean_text", T.StringType()),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("asked_by", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("top_k", T.IntegerType()),
])

SUMMARY_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("opener_tweet_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("generated_at", T.TimestampType()),
    T.StructField("reply", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

ENTITY_GAZETTEER = T.StructType([
    T.StructField("phrase", T.StringType()),
    T.StructField("label", T.StringType()),
])

TURN = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("speaker", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CONVERSATIONS = T.StructType([
    T.StructField("conversation_id", T.LongType()),
    T.StructField("turns", T.ArrayType(TURN)),
])

STRING_LIST = T.ArrayType(T.StringType())

CONVERSATION_FEATURES = T.StructType([
    T.StructField("conversation_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("num_messages", T.LongType()),
    T.StructField("num_customer_messages", T.LongType()),
    T.StructField("num_agent_messages", T.LongType()),
    T.StructField("avg_message_length", T.DoubleType()),
    T.StructField("first_response_time_sec", T.DoubleType()),
    T.StructField("resolution_time_sec", T.DoubleType()),
    T.StructField("initial_sentiment", T.DoubleType()),
    T.StructField("final_sentiment", T.DoubleType()),
    T.StructField("sentiment_improvement", T.DoubleType()),
    T.StructField("intent", T.StringType()),
    T.StructField("products", STRING_LIST),
    T.StructField("locations", STRING_LIST),
    T.StructField("order_numbers", STRING_LIST),
    T.StructField("full_text", T.StringType()),
])

CUSTOMER_FEATURES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("conversation_count", T.LongType()),
    T.StructField("avg_sentiment", T.DoubleType()),
    T.StructField("avg_sentiment_improvement", T.DoubleType()),
    T.StructField("avg_conversation_length", T.DoubleType()),
    T.StructField("avg_response_time_sec", T.DoubleType()),
    T.StructField("negative_conversations", T.LongType()),
    T.StructField("refund_requests", T.LongType()),
])

AGENT_FEATURES = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("conversations_handled", T.LongType()),
    T.StructField("avg_response_time_sec", T.DoubleType()),
    T.StructField("avg_resolution_time_sec", T.DoubleType()),
    T.StructField("avg_sentiment_improvement", T.DoubleType()),
    T.StructField("resolution_rate", T.DoubleType()),
    T.StructField("escalation_rate", T.DoubleType()),
])

CUSTOMER_SEGMENTS = T.StructType(
    CUSTOMER_FEATURES.fields + [
        T.StructField("segment", T.IntegerType()),
        T.StructField("segment_name", T.StringType()),
    ]
)

VECTORS = T.StructType([
    T.StructField("conversation_id", T.LongType()),
    T.StructField("intent", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

# The seven numeric customer features used for segmentation, in order.
SEGMENT_FEATURES = [
    "conversation_count",
    "avg_sentiment",
    "avg_sentiment_improvement",
    "avg_conversation_length",
    "avg_response_time_sec",
    "negative_conversations",
    "refund_requests",
]
