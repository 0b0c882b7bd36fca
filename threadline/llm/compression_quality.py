"""Text quality by compression: which of two dictionaries shortens a text more.

One zstandard dictionary is trained on well-rated texts, one on badly rated
ones. Every text is compressed block by block with each; the difference in
size per input byte, put through a logistic curve fitted on other labelled
texts, is the probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 112_640
SAMPLE_TEXTS = 4_000
SAMPLE_BLOCKS = 4_000
SAMPLE_CHARS = 1_024
LEVEL = 3
GOOD_FROM = 0.3


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of good and bad text and the logistic curve over their size difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _dictionary(blocks: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few blocks to train on: their text itself is the dictionary
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, **settings)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **settings)


def size_differences(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Bytes that the good dictionary saves over the bad one, per byte of each whole text; 0 for empty texts."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    found = np.zeros(len(texts))
    for row, text in enumerate(texts):
        data = (text or "").encode()
        if data:
            blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
            saved = sum(len(with_bad.compress(block)) - len(with_good.compress(block)) for block in blocks)
            found[row] = saved / len(data)
    return found


def _logistic(values: np.ndarray, labels: np.ndarray, shares: tuple[float, float]) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton's method with a small ridge.

    ``shares`` are those of labels 0 and 1 among all labelled texts. The rows
    count as if they had these shares, however many of each label were picked.
    """
    rows_of = np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum())
    counts = np.where(labels == 1, shares[1], shares[0]) * len(labels) / rows_of
    design = np.column_stack([values * 100, np.ones(len(values))])
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (counts * (labels - chance)) - 1e-2 * weights
        curve = (design * (counts * chance * (1 - chance))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] * 100), float(weights[1])


def fit_compression(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    """Train on ``labels`` (doc_id, quality 0 or 1) of ``docs``.

    At most ``SAMPLE_TEXTS`` labelled documents per class are read, picked by
    a hash of their id. Half of them give text blocks (at most
    ``SAMPLE_BLOCKS`` per class) to the dictionaries; the other half fit the
    curve, in which each class weighs as much as it does among all labels.
    With no labels at all every score is 0.5.
    """
    clean = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = None
    for quality in (0, 1):
        part = clean.where(F.col("quality") == quality).orderBy(*order).limit(SAMPLE_TEXTS)
        picked = part if picked is None else picked.unionByName(part)
    picked = picked.withColumnRenamed("doc_id", "labelled_id")
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id")).where(
        "length(text) > 0").select("doc_id", "text", "quality", (F.xxhash64("doc_id") % 2 == 0).alias("for_dictionary"))
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(SAMPLE_CHARS))
    blocks = texts.where("for_dictionary").select("doc_id", "quality", "text", F.explode(starts).alias("at")).select(
        "quality", F.xxhash64("doc_id", "at").alias("pick"), F.substring("text", F.col("at"), SAMPLE_CHARS).alias("block"))
    chosen: dict[int, list[bytes]] = {}
    for quality in (0, 1):
        rows = blocks.where(F.col("quality") == quality).orderBy("pick", "block").limit(SAMPLE_BLOCKS).collect()
        chosen[quality] = [row.block.encode() for row in rows]
    good, bad = _dictionary(chosen[1]), _dictionary(chosen[0])

    @F.arrow_udf("double")
    def difference(column: pa.Array) -> pa.Array:
        return pa.array(size_differences(column.to_pylist(), good, bad), pa.float64())

    held = texts.where("not for_dictionary").select("quality", difference("text").alias("saved")).toPandas()
    slope, offset = 0.0, 0.0
    if len(held):
        share = clean.agg(F.avg("quality")).first()[0]
        slope, offset = _logistic(held["saved"].to_numpy(float), held["quality"].to_numpy(float), (1 - share, share))
    return CompressionModel(good, bad, slope, offset)


def compression_score(model: CompressionModel) -> Column:
    """Probability that ``text`` is good; a null or empty text gets the curve's value for no difference."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        saved = size_differences(texts.to_pylist(), model.good, model.bad)
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * saved + model.offset, -50, 50))), pa.float64())

    return score(F.col("text"))


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of ``GOOD_FROM``) for every document row."""
    return docs.select("doc_id", compression_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))
