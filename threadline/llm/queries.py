"""Corpus queries over a folder of input tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.llm import (compression_quality, language_mixture, ngram_join, quality_rules, retrieval_packing,
                            secret_scan, source_mixing, substring_dedup, token_files, vector_search)
from threadline.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(count: int) -> Column:
    """A document's fold, from a checksum of its id, so that every run splits documents alike."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return quality_rules.judge_quality(docs, quality_rules.fit_ratio(docs, trusted))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    model = language_mixture.fit_languages(docs.where(_fold(3) != 1))
    found = language_mixture.identify_languages(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "languages", "shares")


def compression_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(5) != 0)
    scored = compression_quality.score_quality(docs, compression_quality.fit_compression(docs, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, as counts, a digest and spans."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1 in turn over the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().withColumn("weight", F.element_at(
        F.array(F.lit(5), F.lit(2), F.lit(1)), (place % 3 + 1).cast("int")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix of sources takes from every document, and in which slots they stand."""
    docs = _table(spark, folder, "documents")
    mixed = source_mixing.mix_documents(docs, source_weights(docs))
    return mixed.withColumn("taken", F.aggregate("pieces.words", F.lit(0).cast("long"), lambda total, part: total + part)).select(
        "doc_id", "size", "source_size", "target", "taken", "passes", F.col("pieces").alias("slots"))


def tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = retrieval_packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that occurred earlier are removed, as a digest."""
    left = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return ngram_join.near_duplicate_groups(_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids lie in files of packed ids, and a checksum of the ids read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(_table(spark, folder, "documents"), path,
                             os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE), end_id=0)
    stored = token_files.read_tokens(spark, path)
    n_tokens = F.floor(F.octet_length("ids") / 4)
    return stored.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
