"""Reading input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadline import schemas

INPUT_SCHEMAS = {
    "tweets": schemas.TWEETS,
    "questions": schemas.QUESTIONS,
    "summary_replies": schemas.SUMMARY_REPLIES,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
    "entity_gazetteer": schemas.ENTITY_GAZETTEER,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An input table under ``root`` (``<root>/<name>.parquet``), schema declared."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))
