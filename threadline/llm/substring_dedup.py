"""Remove passages that already occurred earlier in the corpus.

Every word position starts a suffix of its text. Suffixes are put in the order
of a suffix tree: first by their first few words, then by a whole window of
words. Prefixes of variable length split them into groups that fit in memory:
rare openings share a group, frequent ones are split by longer prefixes. In
each group's subtree, the nodes as deep as a window with several suffixes are
the repeats; consecutive ones join to maximal repeats in the texts.

Documents are read in slices of neighbouring ids. A slice sends each distinct
window once, so a passage that every document holds costs one row per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from threadline.llm.arrays import sequence_hashes, slices, text_bytes, text_sums, word_hashes, word_spans

WINDOW_WORDS = 20
OPENING_WORDS = 3
OPENING_BITS = 16
SLICE_CHARS = 8_000_000
GROUP_SUFFIXES = 3_000_000


def _suffixes(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort keys of the suffixes with at least ``window`` words, their word positions, and each text's first word."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    lasts = np.repeat(firsts[1:], np.diff(firsts))
    places = np.flatnonzero(np.arange(len(words)) + window <= lasts)
    if not len(places):
        return np.empty(0, np.uint64), places, firsts
    opening = sequence_hashes(words, min(OPENING_WORDS, window))[places] >> np.uint64(64 - OPENING_BITS)
    return (opening << np.uint64(64 - OPENING_BITS)) | (
        sequence_hashes(words, window)[places] >> np.uint64(OPENING_BITS)), places, firsts


def _opening_counts(texts: DataFrame, window: int) -> np.ndarray:
    """How many suffixes of the whole corpus start with each (hashed) opening."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << OPENING_BITS, np.int64)
        for batch in batches:
            for low, high in slices(batch.column("text")):
                keys, _, _ = _suffixes(batch.column("text").slice(low, high - low), window)
                total += np.bincount((keys >> np.uint64(64 - OPENING_BITS)).astype(np.int64), minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met])], ["opening", "n"])

    rows = texts.select("text").mapInArrow(count, "opening long, n long").groupBy("opening").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << OPENING_BITS, np.int64)
    counts[rows["opening"].to_numpy(int)] = rows["n"]
    return counts


def prefix_groups(counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """First group of every opening, and by how many bits of longer prefixes it is split.

    Groups follow the order of the suffixes and hold about ``limit`` of them.
    """
    group, filled = 0, 0
    first, bits = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    for opening, count in enumerate(counts.tolist()):
        if filled and filled + count > limit:
            group, filled = group + 1, 0
        first[opening] = group
        if count > limit:
            bits[opening] = (-(-count // limit) - 1).bit_length()
            group, filled = group + (1 << int(bits[opening])), 0
        else:
            filled += count
    return first, bits


def _groups_of(keys: np.ndarray, first: np.ndarray, bits: np.ndarray) -> np.ndarray:
    opening = (keys >> np.uint64(64 - OPENING_BITS)).astype(np.int64)
    deeper = (keys << np.uint64(OPENING_BITS)) >> np.uint64(32)
    return first[opening] + (deeper.astype(np.int64) >> (32 - bits[opening]))


def _id_slices(texts: DataFrame) -> np.ndarray:
    """Document ids that part the corpus into slices of about ``SLICE_CHARS``: eight bytes for each slice."""
    total = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()["chars"]
    count = -(-total // SLICE_CHARS)
    if count < 2:
        return np.empty(0, np.int64)
    shares = F.array(*[F.lit(part / count) for part in range(1, count)])
    found = texts.agg(F.percentile_approx("doc_id", shares, F.lit(max(10_000, 20 * count))).alias("ids")).first()["ids"]
    return np.unique(np.array(found, np.int64))


def _ordered(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word inside a run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id or further up in the same
    one; whether a run repeats is judged on the input, not on what is left.
    Returns doc_id, n_words, n_removed, ``removed`` (word ranges, ends
    exclusive) and ``kept`` (the other words, joined by spaces). Null and
    empty texts have no words. Rows without doc_id are left out; a row that
    repeats a document comes after it and loses its repeated words.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where(
        "doc_id is not null")
    borders = _id_slices(texts)
    first, bits = prefix_groups(_opening_counts(texts, window), GROUP_SUFFIXES)

    def slice_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, ids.to_numpy(zero_copy_only=False), "left"), pa.int64())

    sliced = texts.withColumn("slice", F.arrow_udf(slice_of, LongType())("doc_id"))

    def send(rows: pa.Table) -> pa.Table:
        keys, _, _ = _suffixes(_ordered(rows).column("text").combine_chunks(), window)
        keys = np.unique(keys)
        groups = _groups_of(keys, first, bits)
        cuts = np.append(np.flatnonzero(np.append(True, groups[1:] != groups[:-1])), len(keys)) if len(keys) else [0]
        return pa.table({
            "prefix_group": pa.array(groups[cuts[:-1]] if len(keys) else [], pa.int64()),
            "slice": pa.array([rows.column("slice")[0].as_py()] * (len(cuts) - 1), pa.int64()),
            "suffixes": pa.array([keys[low:high].tobytes() for low, high in zip(cuts, cuts[1:], strict=False)], pa.binary())})

    def find(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("slice")
        parts = [np.frombuffer(value.as_buffer(), np.uint64) for value in rows.column("suffixes")]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        later = np.zeros(len(keys), bool)
        later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        cuts = np.append(0, np.cumsum([len(part) for part in parts]))
        found = [part[later[low:high]].tobytes() for part, low, high in zip(parts, cuts, cuts[1:], strict=False)]
        return pa.table({"slice": rows.column("slice"), "repeats": pa.array(found, pa.binary())}).filter(
            pa.array([bool(repeats) for repeats in found], pa.bool_()))

    def remove(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows = _ordered(rows)
        texts = rows.column("text").combine_chunks()
        keys, places, firsts = _suffixes(texts, window)
        repeats = np.sort(np.concatenate([np.frombuffer(value.as_buffer(), np.uint64) for value in known.column("repeats")]
                                         or [np.empty(0, np.uint64)]))
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        if len(repeats):
            at = np.minimum(np.searchsorted(repeats, keys), len(repeats) - 1)
            again |= repeats[at] == keys
        change = np.zeros(firsts[-1] + 1, np.int64)
        change[places[again]] += 1
        change[places[again] + window] -= 1
        gone = np.cumsum(change)[:-1] > 0
        removed, kept = [], []
        for text, low, high in zip(texts, firsts, firsts[1:], strict=False):
            words, out = text.as_buffer().to_pybytes().split(), gone[low:high]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], out, [False]]).astype(np.int8)))
            removed.append([{"start": int(start), "end": int(end)} for start, end in edges.reshape(-1, 2)])
            kept.append(b" ".join(compress(words, ~out) if len(edges) else words).decode())
        return pa.table({
            "doc_id": rows.column("doc_id"), "n_words": pa.array(np.diff(firsts), pa.int64()),
            "n_removed": pa.array(text_sums(gone, firsts), pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.string())})

    sent = sliced.groupBy("slice").applyInArrow(send, "prefix_group long, slice long, suffixes binary")
    known = sent.groupBy("prefix_group").applyInArrow(find, "slice long, repeats binary")
    return sliced.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept string")
