"""The per-conversation feature table and its parts.

All per-conversation values come from one shuffle of the flat turn table by
``conversation_id``: a ``lead`` window finds adjacent customer-then-agent
pairs and a single aggregate over the same partitioning produces timing,
counts, the sentiment arc, the opener's intent and the full text. Entity
lists are then computed row-wise on the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.intent import keyword_intent
from threadline.functions.entities import gazetteer_spans, order_numbers, with_known_products
from threadline.operators.enrichment import entity_record, load_gazetteer, model_entities, model_intent


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def _is_customer() -> Column:
    return F.col("speaker") == "customer"


def _is_agent() -> Column:
    return F.col("speaker") == "agent"


def _customer_turn() -> Column:
    return F.when(_is_customer(), F.col("turn_index"))


def _ordered_text() -> Column:
    parts = F.array_sort(F.collect_list(F.struct("turn_index", "text")))
    return F.array_join(F.transform(parts, lambda p: p["text"]), " ")


def conversation_text(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conversation_id").agg(_ordered_text().alias("full_text"))


def conversation_profile(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conversation_id").agg(*_profile_aggs())


def _profile_aggs() -> list[Column]:
    return [
        F.min_by("created_at", "turn_index").alias("started_at"),
        F.min_by("author_id", _customer_turn()).alias("customer_id"),
        F.min_by("author_id", F.when(_is_agent(), F.col("turn_index"))).alias("agent_id"),
        F.count(F.lit(1)).alias("num_messages"),
        F.count_if(_is_customer()).alias("num_customer_messages"),
        F.count_if(_is_agent()).alias("num_agent_messages"),
        F.avg(F.char_length("text")).alias("avg_message_length"),
    ]


def _with_next_turn(turns: DataFrame) -> DataFrame:
    w = Window.partitionBy("conversation_id").orderBy("turn_index")
    return turns.withColumn("_next_speaker", F.lead("speaker").over(w)) \
        .withColumn("_next_time", F.lead("created_at").over(w))


def _first_response_agg() -> Column:
    pair = _is_customer() & (F.col("_next_speaker") == "agent")
    return F.min_by(_seconds(F.col("_next_time"), F.col("created_at")),
                    F.when(pair, F.col("turn_index"))).alias("first_response_time_sec")


def _resolution_agg() -> Column:
    return _seconds(F.max_by("created_at", "turn_index"), F.min_by("created_at", "turn_index")) \
        .alias("resolution_time_sec")


def first_response_time(turns: DataFrame) -> DataFrame:
    return _with_next_turn(turns).groupBy("conversation_id").agg(_first_response_agg())


def resolution_time(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conversation_id").agg(_resolution_agg())


def _arc_aggs() -> list[Column]:
    return [
        F.coalesce(F.min_by("sentiment", _customer_turn()), F.lit(0.0)).alias("initial_sentiment"),
        F.coalesce(F.max_by("sentiment", _customer_turn()), F.lit(0.0)).alias("final_sentiment"),
    ]


def sentiment_arc(scored_turns: DataFrame) -> DataFrame:
    return scored_turns.groupBy("conversation_id").agg(*_arc_aggs()).withColumn(
        "sentiment_improvement", F.col("final_sentiment") - F.col("initial_sentiment"))


def _opener_text_agg() -> Column:
    return F.coalesce(F.min_by("text", _customer_turn()), F.lit("")).alias("opener_text")


def conversation_intent(turns: DataFrame) -> DataFrame:
    return turns.groupBy("conversation_id").agg(_opener_text_agg()) \
        .withColumn("intent", keyword_intent("opener_text"))


def conversation_features(scored_turns: DataFrame, gazetteer: DataFrame | list, intent_model=None, entity_model=None) -> DataFrame:
    """The central table, one row per conversation, from scored flat turns.

    ``intent_model`` (see ``model_intent``) labels the first customer turn in
    place of the keyword rules; ``entity_model`` (see ``model_entities``) tags
    the full text in place of the gazetteer. Known products are added to either.
    """
    base = _with_next_turn(scored_turns).groupBy("conversation_id").agg(
        *_profile_aggs(),
        _first_response_agg(),
        _resolution_agg(),
        *_arc_aggs(),
        _opener_text_agg(),
        _ordered_text().alias("full_text"),
    )
    # Entities are one column that the product, location and order number lists all read.
    if entity_model:
        base = base.withColumn("_found", model_entities("full_text", entity_model))
        ents = {"product": with_known_products(F.col("_found.product"), "full_text"), "location": F.col("_found.location"),
                "order_number": order_numbers("full_text")}
    else:
        pairs = gazetteer if isinstance(gazetteer, list) else load_gazetteer(gazetteer)
        base = base.withColumn("_spans", gazetteer_spans("full_text", pairs))
        ents = entity_record(F.col("full_text"), pairs, F.col("_spans"))
    intent = model_intent("opener_text", intent_model) if intent_model else keyword_intent("opener_text")
    return base.select(
        "conversation_id", "started_at", "customer_id", "agent_id",
        "num_messages", "num_customer_messages", "num_agent_messages", "avg_message_length",
        "first_response_time_sec", "resolution_time_sec",
        "initial_sentiment", "final_sentiment",
        (F.col("final_sentiment") - F.col("initial_sentiment")).alias("sentiment_improvement"),
        intent.alias("intent"),
        ents["product"].alias("products"),
        ents["location"].alias("locations"),
        ents["order_number"].alias("order_numbers"),
        "full_text",
    )


def extract_entities(conversation_texts: DataFrame, gazetteer: DataFrame | list) -> DataFrame:
    return conversation_texts.select("conversation_id", entity_record(F.col("full_text"), gazetteer).alias("entities"))
