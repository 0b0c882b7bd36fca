"""Languages of a text as a mixture, found by expectation maximisation.

Each language is a multinomial over hashed byte n-grams, counted on labelled
texts. A text is cut into short spans; its language proportions are the
mixture weights that make the spans' n-grams likeliest. Languages are added
one by one as long as the likelihood gain exceeds a penalty per language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.llm.arrays import SLICE_BYTES, gram_buckets, slices, text_bytes, text_sums
from threadline.llm.gram_counts import BUCKET_BITS, GRAM_BYTES, gram_counts

SPAN_BYTES = 48
ROUNDS = 12
LANGUAGE_PENALTY = 6.0
UNKNOWN = "und"
SMOOTHING = 0.5

_letter = regex.compile(r"\p{L}")
PREDICTION = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.string())),
                        ("shares", pa.list_(pa.float64()))])


@dataclass(frozen=True)
class LanguageModel:
    """Log probability (bucket, language) of n-grams, for each named language."""

    languages: list[str]
    log_likelihoods: np.ndarray


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Count the n-grams of every text with a non-null ``lang``."""
    languages, counts = gram_counts(
        labelled.where("lang is not null").select("text", F.col("lang").cast("string").alias("label")))
    counts = counts + SMOOTHING
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32))


def _mixture(spans: np.ndarray, firsts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture weights and log likelihood of each text, using its ``allowed`` languages."""
    counts = np.maximum(1, np.diff(firsts))
    weights = allowed / allowed.sum(axis=1, keepdims=True)
    owners = np.repeat(np.arange(len(counts)), np.diff(firsts))
    top = spans.max(axis=1, keepdims=True)
    likelihoods = np.exp(np.maximum(spans - top, -600))
    for _ in range(ROUNDS):
        shares = likelihoods * weights[owners]
        total = shares.sum(axis=1, keepdims=True) + 1e-300
        weights = text_sums(shares / total, firsts) / counts[:, None]
    total = (likelihoods * weights[owners]).sum(axis=1) + 1e-300
    return weights, text_sums(np.log(total) + top[:, 0], firsts)


def _language_sets(spans: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Language proportions of each text over its best set of languages; rows without spans are zero."""
    n_texts, n_languages = len(firsts) - 1, spans.shape[1]
    best = np.zeros((n_texts, n_languages))
    if not len(spans):
        return best
    full, _ = _mixture(spans, firsts, np.ones((n_texts, n_languages)))
    single = text_sums(spans.astype(np.float64), firsts)
    rank = np.argsort(np.argsort(-(full + 1e-9 * (single == single.max(axis=1, keepdims=True))), axis=1), axis=1)
    best_value = np.full(n_texts, -np.inf)
    for size in range(1, n_languages + 1):
        weights, value = _mixture(spans, firsts, (rank < size).astype(float))
        value = value - LANGUAGE_PENALTY * size
        better = value > best_value
        best[better], best_value[better] = weights[better], value[better]
        if not better.any():
            break
    return best


def _span_likelihoods(grams: np.ndarray, cuts: np.ndarray, log_likelihoods: np.ndarray) -> np.ndarray:
    """Log likelihood of each span by language, looked up for a bounded number of spans at a time."""
    found = np.zeros((len(cuts) - 1, log_likelihoods.shape[1]))
    step = max(1, SLICE_BYTES // (SPAN_BYTES * log_likelihoods.shape[1]))
    for low in range(0, len(found), step):
        borders = cuts[low:low + step + 1]
        found[low:low + step] = text_sums(log_likelihoods[grams[borders[0]:borders[-1]]], borders - borders[0])
    return found


def predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Main language, its share, and the whole mixture of each text, as an array of ``PREDICTION``."""
    names = np.array(model.languages, object)
    rows: list[dict] = []
    for low, high in slices(texts, max(1 << 16, SLICE_BYTES // max(1, len(names)))):
        part = texts.slice(low, high - low)
        readable = np.array([bool(text and _letter.search(text)) for text in part.to_pylist()], bool)
        data, offsets = text_bytes(part)
        grams, places = gram_buckets(data, offsets, GRAM_BYTES, BUCKET_BITS)
        lengths = np.diff(places)
        counts = -(-lengths // SPAN_BYTES)
        firsts = np.append(0, np.cumsum(counts))
        within = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
        cuts = np.append(np.repeat(places[:-1], counts) + within * SPAN_BYTES, places[-1])
        if len(names):
            shares = _language_sets(_span_likelihoods(grams, cuts, model.log_likelihoods), firsts)
            if len(names) and (lengths == 0).any():
                shares[lengths == 0] = 1 / len(names)
        for row, known in enumerate(readable):
            if not known or not len(names):
                rows.append({"lang_pred": UNKNOWN, "score": 0.0, "languages": [], "shares": []})
                continue
            order = [at for at in np.argsort(-shares[row], kind="stable") if shares[row, at] > 0]
            rows.append({"lang_pred": names[order[0]], "score": min(1.0, float(shares[row, order[0]])),
                         "languages": [names[at] for at in order], "shares": shares[row, order].tolist()})
    return pa.array(rows, PREDICTION)


def language_mixture(model: LanguageModel) -> Column:
    """A column over ``text``: main language, its share as score, and all languages of the text with shares.

    A null text, one without a letter, and any text when no language was
    learned get the language ``und`` and score 0. Texts too short for one
    n-gram get equal shares of all languages, the first by name leading.
    """

    @F.arrow_udf("lang_pred string, score double, languages array<string>, shares array<double>")
    def mixture(texts: pa.Array) -> pa.Array:
        return predict(texts, model)

    return mixture(F.col("text"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One prediction per document row, under ``doc_id``."""
    return docs.select("doc_id", language_mixture(model).alias("found")).select("doc_id", "found.*")
