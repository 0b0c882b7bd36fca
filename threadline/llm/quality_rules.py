"""Quality rules: plain text measures and a likelihood ratio between trusted and raw text.

The ratio compares two multinomials over hashed byte n-grams: one counted on
trusted texts, one on the whole corpus. A text's score is the mean log ratio
of its n-grams, so long and short texts are judged alike, and every text
below one fixed threshold is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.llm.arrays import (gram_buckets, sequence_hashes, slices, text_bytes, text_sums, word_hashes,
                                   word_spans, WORD_BREAKS)
from threadline.llm.gram_counts import BUCKET_BITS, GRAM_BYTES, gram_counts

TRUSTED_TEXTS = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LOG_RATIO = -0.35
RAW_SHARE = 0.01
REPEAT_WORDS = 3
SYMBOLS = b"#*$%&|<>"

_breaks = np.isin(np.arange(256), list(WORD_BREAKS))
_symbols = np.isin(np.arange(256), list(SYMBOLS))
_strip = WORD_BREAKS.decode()

MEASURES = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                      ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                      ("log_ratio", pa.float64()), ("kept", pa.bool_())])


@dataclass(frozen=True)
class RatioModel:
    """Log ratio of trusted to raw probability for every n-gram bucket."""

    log_ratios: np.ndarray


def fit_ratio(docs: DataFrame, trusted_ids: DataFrame) -> RatioModel:
    """Count n-grams of all ``docs`` and of those named in ``trusted_ids``.

    At most ``TRUSTED_TEXTS`` trusted documents, picked by a hash of their
    id, describe the target; the raw side always counts the whole corpus.
    Without trusted documents every ratio is 0 and no text is rejected by it.
    """
    picked = (trusted_ids.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
              .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED_TEXTS))
    marked = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("trusted_id"), "left")
    labels, counts = gram_counts(marked.select(
        "text", F.when(F.col("trusted_id").isNull(), "raw").otherwise("trusted").alias("label")))
    raw = counts.sum(axis=0) + 1
    raw /= raw.sum()
    if "trusted" not in labels:
        return RatioModel(np.zeros(1 << BUCKET_BITS, np.float32))
    target = counts[labels.index("trusted")]
    target = (1 - RAW_SHARE) * target / max(1, target.sum()) + RAW_SHARE * raw
    return RatioModel(np.log(target / target.sum() / raw).astype(np.float32))


def _repeated_words(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per text, the words inside three-word windows that the text holds twice or more."""
    covered = np.zeros(len(words), bool)
    owners = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    if len(words) >= REPEAT_WORDS:
        last = len(words) - REPEAT_WORDS + 1
        places = np.flatnonzero(owners[:last] == owners[REPEAT_WORDS - 1:])
        windows = sequence_hashes(words, REPEAT_WORDS)[places] + owners[places].astype(np.uint64) * np.uint64(
            0x9E3779B97F4A7C15)
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        again = places[order[np.append(same, False) | np.append(False, same)]] if len(order) else places
        for step in range(REPEAT_WORDS):
            covered[again + step] = True
    return text_sums(covered, firsts)


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(_strip)]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array, model: RatioModel) -> pa.Array:
    """Measures and verdict of every text, as an array of ``MEASURES``."""
    parts = []
    for low, high in slices(texts):
        part = texts.slice(low, high - low)
        data, offsets = text_bytes(part)
        starts, ends, firsts = word_spans(data, offsets)
        n_words = np.diff(firsts)
        repeats = _repeated_words(word_hashes(data, starts, ends), firsts)
        grams, places = gram_buckets(data, offsets, GRAM_BYTES, BUCKET_BITS)
        ratio = text_sums(model.log_ratios[grams].astype(np.float64), places) / np.maximum(1, np.diff(places))
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
        columns = [n_words, text_sums(~_breaks[data] & (data & 0xC0 != 0x80), offsets),
                   text_sums(_symbols[data], offsets), [_repeated_lines(text) for text in part.to_pylist()],
                   repeats, failed, ratio, ~failed & (ratio >= MIN_LOG_RATIO)]
        parts.append(pa.StructArray.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, MEASURES, strict=True)],
            fields=list(MEASURES)))
    return pa.concat_arrays(parts) if parts else pa.array([], MEASURES)


def quality_measures(model: RatioModel) -> Column:
    """A column of measures over ``text``: word and character counts, repeats, log ratio and the verdict ``kept``.

    A null or empty text has no words and is rejected. Repeated rows are
    judged one by one and alike.
    """
    schema = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, log_ratio double, kept boolean")

    @F.arrow_udf(schema)
    def measures(texts: pa.Array) -> pa.Array:
        return measure(texts, model)

    return measures(F.col("text"))


def judge_quality(docs: DataFrame, model: RatioModel) -> DataFrame:
    """One row of measures per document row, under ``doc_id``."""
    return docs.select("doc_id", quality_measures(model).alias("measures")).select("doc_id", "measures.*")


def keep_quality(docs: DataFrame, model: RatioModel) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return docs.where(quality_measures(model)["kept"])
