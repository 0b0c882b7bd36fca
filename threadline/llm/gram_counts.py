"""Hashed byte n-gram counts by class of text, counted over every row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.arrays import gram_buckets, slices, text_bytes

GRAM_BYTES = 4
BUCKET_BITS = 16


def gram_counts(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Classes in order and an array (class, bucket) of n-gram counts.

    ``texts`` has the columns ``text`` and ``label`` (a non-null string).
    Each task adds up its own counts, so that what is shuffled and what the
    caller receives is bounded by classes times buckets, at any input size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column("label").dictionary_encode()
            names, codes = labels.dictionary.to_pylist(), labels.indices.to_numpy(zero_copy_only=False)
            for low, high in slices(batch.column("text")):
                data, offsets = text_bytes(batch.column("text").slice(low, high - low))
                buckets, places = gram_buckets(data, offsets, GRAM_BYTES, BUCKET_BITS)
                owners = np.repeat(codes[low:high], np.diff(places))
                for code in np.unique(owners):
                    found = np.bincount(buckets[owners == code], minlength=1 << BUCKET_BITS)
                    name = names[code]
                    totals[name] = totals[name] + found if name in totals else found
        for name, found in totals.items():
            filled = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(filled), pa.string()), pa.array(filled, pa.int32()),
                 pa.array(found[filled], pa.int64())], ["label", "bucket", "n"])

    counted = (texts.select("text", "label").mapInArrow(count, "label string, bucket int, n long")
               .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    labels = sorted(counted["label"].unique())
    counts = np.zeros((len(labels), 1 << BUCKET_BITS))
    codes = {name: code for code, name in enumerate(labels)}
    counts[counted["label"].map(codes).to_numpy(int), counted["bucket"].to_numpy(int)] = counted["n"]
    return labels, counts
