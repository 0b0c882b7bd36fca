"""Per-message text enrichment: sentiment, intent and entities.

Rule tables are small, fixed inputs (a word lexicon, a name gazetteer). They
are collected once, with their size checked, and compiled into literal maps
and patterns, so every message is scored inside its own row with no shuffle.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.functions import entities as ent
from threadline.functions.intent import keyword_intent as intent_expr
from threadline.functions.sentiment import lexicon_literal, sentiment_score
from threadline.session import ship_by_value

ship_by_value(__name__)


def load_lexicon(lexicon: DataFrame) -> dict[str, float]:
    """The lexicon as a dict. It is a rule table, whose size does not depend on the messages."""
    rows = lexicon.select("term", "valence").where(F.col("term").isNotNull()).collect()
    return {r["term"]: float(r["valence"]) for r in rows if r["valence"] is not None}


def load_gazetteer(gazetteer: DataFrame) -> list[tuple[str, str]]:
    rows = gazetteer.select("phrase", "label").where(F.col("phrase").isNotNull()).distinct().collect()
    return sorted((r["phrase"], r["label"]) for r in rows)


def sentiment_column(text: str | Column, lexicon: DataFrame | dict) -> Column:
    entries = lexicon if isinstance(lexicon, dict) else load_lexicon(lexicon)
    return sentiment_score(text, lexicon_literal(entries))


def score_sentiment(clean: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment in [-1, 1] of each cleaned message's ``clean_text``."""
    return clean.select("tweet_id", sentiment_column("clean_text", lexicon).alias("sentiment"))


def keyword_intent(clean: DataFrame) -> DataFrame:
    return clean.select("tweet_id", intent_expr("clean_text").alias("intent"))


def entity_columns(text: str | Column, gazetteer: DataFrame | list, spans: Column | None = None) -> dict[str, Column]:
    """location, company, product (tagged only), money and date lists."""
    pairs = gazetteer if isinstance(gazetteer, list) else load_gazetteer(gazetteer)
    names = ent.name_spans(text, pairs, spans)
    return {
        "location": names["location"],
        "company": names["company"],
        "product": names["product"],
        "money": ent.money(text),
        "date": ent.dates(text),
    }


def tag_entities(clean: DataFrame, gazetteer: DataFrame) -> DataFrame:
    cols = entity_columns("clean_text", gazetteer)
    return clean.select("tweet_id", *[c.alias(k) for k, c in cols.items()])


def known_products(clean: DataFrame, gazetteer: DataFrame) -> DataFrame:
    cols = entity_columns("clean_text", gazetteer)
    return clean.select("tweet_id", ent.with_known_products(cols["product"], "clean_text").alias("products"))


def order_numbers(clean: DataFrame) -> DataFrame:
    return clean.select("tweet_id", ent.order_numbers("clean_text").alias("order_numbers"))


def entity_record(text: str | Column, gazetteer: DataFrame | list, spans: Column | None = None) -> Column:
    """The six-list entity struct of a text (``spans``: its gazetteer spans, when already computed)."""
    cols = entity_columns(text, gazetteer, spans)
    return F.struct(
        ent.with_known_products(cols["product"], text).alias("product"),
        cols["location"].alias("location"),
        cols["money"].alias("money"),
        cols["date"].alias("date"),
        cols["company"].alias("company"),
        ent.order_numbers(text).alias("order_number"),
    )


# -- model plug-ins -----------------------------------------------------------

def _label_description(label: str) -> list[str]:
    """Phrases describing a label: its keyword rule when it has one, and its own words."""
    from threadline.functions.intent import INTENT_RULES

    phrases = [label.lower()] + [w for w in label.lower().split() if len(w) > 2]
    for name, keywords in INTENT_RULES:
        if name == label:
            phrases += keywords
    return list(dict.fromkeys(phrases))


def zero_shot_intent(conversations: DataFrame, labels: list[str], scorer=None) -> DataFrame:
    """Most fitting label of each conversation's opening customer text, never 'Other'.

    ``conversations`` has ``conversation_id`` and ``opener_text``. The default
    scorer counts the label-description phrases the text contains, with ties
    going to the earlier label; ``scorer(texts: pd.Series, labels) -> pd.Series``
    plugs in a model and runs in Arrow batches.
    """
    if not labels:
        raise ValueError("at least one label is needed")
    text = F.lower(F.coalesce(F.col("opener_text"), F.lit("")))
    if scorer is None:
        candidates = []
        for i, label in enumerate(labels):
            score = sum((F.when(text.contains(p), F.lit(1)).otherwise(F.lit(0)) for p in _label_description(label)),
                        F.lit(0))
            candidates.append(F.struct(score.alias("s"), F.lit(-i).alias("o"), F.lit(label).alias("label")))
        best = F.greatest(*candidates)["label"] if len(candidates) > 1 else candidates[0]["label"]
        return conversations.select("conversation_id", "opener_text", best.alias("intent"))

    label_list = list(labels)

    @F.pandas_udf("string")
    def pick(texts: pd.Series) -> pd.Series:
        chosen = pd.Series(scorer(texts.fillna(""), label_list), index=texts.index)
        return chosen.where(chosen.isin(label_list), label_list[0])

    return conversations.select("conversation_id", "opener_text", pick(F.col("opener_text")).alias("intent"))


ENTITY_LISTS = ["location", "company", "product", "money", "date"]
MODEL_LABEL_TARGETS = {"GPE": "location", "LOC": "location", "ORG": "company",
                       "MONEY": "money", "DATE": "date", "PRODUCT": "product"}


def model_entities(text: str | Column, model) -> Column:
    """Struct of the five entity lists that ``model(texts: pd.Series) -> list of [(span, label)]`` finds in a text.

    Runs in Arrow batches; labels map to the five lists, other labels are
    dropped, each list keeps distinct spans found in the text in first-seen order.
    """
    out_type = "struct<" + ",".join(f"{k}:array<string>" for k in ENTITY_LISTS) + ">"

    @F.pandas_udf(out_type)
    def tag(batch: pd.Series) -> pd.DataFrame:
        found = model(batch.fillna(""))
        rows = []
        for text, spans in zip(batch.fillna(""), found):
            lists = {k: [] for k in ENTITY_LISTS}
            for span, label in spans or []:
                key = MODEL_LABEL_TARGETS.get(label)
                if key and span and span in text and span not in lists[key]:
                    lists[key].append(span)
            rows.append(lists)
        return pd.DataFrame(rows, columns=ENTITY_LISTS)

    return tag(F.col(text) if isinstance(text, str) else text)


def model_intent(text: str | Column, model) -> Column:
    """The label that ``model(texts: pd.Series)`` gives each text, in Arrow batches."""

    @F.pandas_udf("string")
    def label(batch: pd.Series) -> pd.Series:
        return pd.Series(model(batch.fillna("")), index=batch.index, dtype=object)

    return label(F.col(text) if isinstance(text, str) else text)


def model_entity_tagging(texts: DataFrame, model) -> DataFrame:
    """Entity lists of each conversation text from a caller's model (see ``model_entities``)."""
    return texts.select("conversation_id", model_entities("full_text", model).alias("_e")).select(
        "conversation_id", *[F.col(f"_e.{k}").alias(k) for k in ENTITY_LISTS])
