"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. Bad texts and near copies go,
secrets are blanked out, sources are mixed to their target weights, and the
mix is packed into windows of tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.llm import ngram_join, quality_rules, queries, retrieval_packing, secret_scan, source_mixing
from threadline.session import scratch_path, stage


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where the documents have it, as the length of their present text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Null and empty texts go; repeated rows are judged alike."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return quality_rules.keep_quality(docs, quality_rules.fit_ratio(docs, trusted))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, of the document with the smallest id, of each group of near duplicates.

    Null and empty texts resemble nothing and stay. Rows without id all stay.
    """
    groups = ngram_join.near_duplicate_groups(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    text = F.xxhash64("text")
    rows = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), text)).orderBy(text)
    numbered = docs.join(copies, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("document"), F.row_number().over(rows).alias("row_no"))
    return numbered.where("row_no = 1 or document.doc_id is null").select("document.*")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a placeholder in place of each secret. Null texts stay null."""
    return _with_length(docs.withColumn("text", secret_scan.without_secrets()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them.

    Null as a source is a source of its own. Null and empty texts and rows
    without id have nothing to give and go.
    """
    return _with_length(source_mixing.mixed_texts(docs, queries.source_weights(docs)))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and places in the training sequences.

    A null or empty text is its end mark alone; repeated rows are packed one by one.
    """
    return retrieval_packing.pack_documents(docs, queries.tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("secret scan", blank_secrets),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), scratch_path(spark, name.replace(" ", "-")))
    return docs
