"""Pack documents into training windows next to documents on the same subject.

Documents are dealt into shards by subject, so that a document's neighbours are
mostly in its own shard however many there are. Each shard weighs its terms by
BM25. The next unused document seeds a window; the index returns its
unused neighbours, best first, and they fill the window. The document that
crosses the window's end is cut there, and its rest seeds the next window, so
only the last window of a shard is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.arrays import slices
from threadline.llm.word_tokens import word_tokenizer
from threadline.session import scratch_path, stage

WINDOW = 4_096
SHARD_TOKENS = 1_500_000
SAMPLED_PER_SHARD = 48
DIRECTIONS = 64
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def tokenize(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` (packed ids, ``end_id`` last) of every row."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        size = tokenizer.dtype.itemsize
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                ids, places = tokenizer.encode(part.column("text"))
                data = ids.tobytes()
                packed = [data[first * size:last * size] + end for first, last in zip(places, places[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(places) + 1, pa.int64()), pa.array(packed, pa.binary())],
                    ["doc_id", "n_tokens", "tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, n_tokens long, tokens binary")


def _document_counts(tokens: DataFrame, dtype: np.dtype, vocabulary: int) -> np.ndarray:
    """In how many documents each id occurs, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for value in batch.column("tokens"):
                total[np.unique(np.frombuffer(value.as_buffer(), dtype))] += 1
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met])], ["token", "n"])

    rows = tokens.select("tokens").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary, np.int64)
    counts[rows["token"].to_numpy(int)] = rows["n"]
    return counts


def subject_vectors(documents: list[np.ndarray], rarity: np.ndarray) -> np.ndarray:
    """A unit vector per document: its weighted terms, each a fixed random direction, so that shared terms bring vectors close."""
    directions = np.random.default_rng(0).standard_normal((len(rarity), DIRECTIONS), np.float32)
    vectors = np.empty((len(documents), DIRECTIONS), np.float32)
    for row, document in enumerate(documents):
        terms, counts = np.unique(document, return_counts=True)
        vectors[row] = (rarity[terms] * counts / (counts + SATURATION)).astype(np.float32) @ directions[terms]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class SubjectTree:
    """Halves a sample again and again where it varies most, until each group has about one shard's share of its tokens.

    Groups that cannot be halved, such as many copies of one text, keep several
    shares: ``parts`` tells over how many shards each group is spread.
    """

    def __init__(self, vectors: np.ndarray, tokens: np.ndarray, shards: int) -> None:
        self._axes, self._borders, self._children = [], [], []
        self._depth = 0
        self._share = tokens.sum() / shards
        self._grow(vectors, tokens, 0)
        self._axes, self._borders, self._children = np.array(self._axes, np.float32), np.array(self._borders), np.array(self._children)
        shares = np.bincount(self.groups(vectors), tokens, len(self._axes)) / self._share
        self.parts = np.maximum(np.ceil(shares / 2), 1).astype(np.int64)

    def _grow(self, vectors: np.ndarray, tokens: np.ndarray, depth: int) -> int:
        node = len(self._axes)
        self._axes.append(np.zeros(DIRECTIONS))
        self._borders.append(0.0)
        self._children.append((node, node))
        self._depth = max(self._depth, depth)
        if tokens.sum() < 1.5 * self._share or len(vectors) < 2:
            return node
        axis = np.linalg.eigh(np.cov(vectors, rowvar=False))[1][:, -1].astype(np.float32)
        along = (vectors * axis).sum(axis=1)
        order = np.argsort(along, kind="stable")
        middle = np.searchsorted(np.cumsum(tokens[order]), tokens.sum() / 2)
        near = along[order[max(middle, 1) - 1:middle + 2]]
        border = float(near[:-1][np.diff(near).argmax()] + near[1:][np.diff(near).argmax()]) / 2 if len(near) > 1 else float(near[0])
        upper = along > border
        if upper.all() or not upper.any() or np.ptp(along) < 1e-4:
            return node
        self._axes[node], self._borders[node] = axis, border
        self._children[node] = (self._grow(vectors[~upper], tokens[~upper], depth + 1), self._grow(vectors[upper], tokens[upper], depth + 1))
        return node

    def groups(self, vectors: np.ndarray) -> np.ndarray:
        """The group of each vector."""
        nodes = np.zeros(len(vectors), np.int64)
        for _ in range(self._depth):
            upper = (vectors * self._axes[nodes]).sum(axis=1) > self._borders[nodes]
            nodes = self._children[nodes, upper.astype(int)]
        return nodes


def _dealt(tokens: DataFrame, dtype: np.dtype, rarity: np.ndarray, documents: int, shards: int) -> DataFrame:
    """Add ``shard``: documents on one subject share one, and every shard has about equally many tokens."""
    if shards == 1:
        return tokens.withColumn("shard", F.lit(0).cast("long"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            yield batch, subject_vectors([np.frombuffer(value.as_buffer(), dtype) for value in batch.column("tokens")], rarity)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in vectors(batches):
            yield pa.RecordBatch.from_arrays([batch.column("n_tokens"), pa.array([row.tobytes() for row in found], pa.binary())],
                                             ["n_tokens", "vector"])

    one_in = max(1, documents // (SAMPLED_PER_SHARD * shards))
    rows = (tokens.where(F.pmod(F.xxhash64("n_tokens", "doc_id"), F.lit(one_in)) == 0)
            .mapInArrow(sample, "n_tokens long, vector binary").orderBy("vector").toPandas())
    if rows.empty:
        return tokens.withColumn("shard", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(shards)))
    tree = SubjectTree(np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(-1, DIRECTIONS), rows["n_tokens"].to_numpy(float), shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in vectors(batches):
            groups = tree.groups(found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(groups), pa.array(tree.parts[groups])],
                                             [*batch.schema.names, "subject", "parts"])

    return (tokens.mapInArrow(deal, "doc_id long, n_tokens long, tokens binary, subject long, parts long")
            .withColumn("shard", F.col("subject") + len(tree.parts) * F.pmod(F.xxhash64("doc_id", "n_tokens"), "parts"))
            .drop("subject", "parts"))


class ShardIndex:
    """Terms of one shard's documents with BM25 weights."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray) -> None:
        lengths = np.array([len(document) for document in documents])
        owners = np.repeat(np.arange(len(documents)), lengths)
        keys, counts = np.unique(owners * len(rarity) + np.concatenate(documents), return_counts=True)
        owners, self._terms = np.divmod(keys, len(rarity))
        damped = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / lengths.mean())
        self._weights = (rarity[self._terms] * counts * (SATURATION + 1) / (counts + damped[owners])).astype(np.float32)
        self._borders = np.searchsorted(owners, np.arange(len(documents) + 1))
        self._asked = np.zeros(len(rarity), np.float32)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share terms with the seed, best first by all shared terms."""
        terms = self._terms[self._borders[seed]:self._borders[seed + 1]]
        self._asked[terms] = 1
        scores = np.add.reduceat(self._weights * self._asked[self._terms], self._borders[:-1])
        self._asked[terms] = 0
        found = np.flatnonzero((scores > 0) & unused)
        return found[np.argsort(-scores[found], kind="stable")]


def pack_shard(documents: list[np.ndarray], rarity: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every id of every document once."""
    index = ShardIndex(documents, rarity)
    unused = np.ones(len(documents), bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = filled = 0

    def place(document: int) -> None:
        nonlocal sequence, filled
        unused[document] = False
        start, size = 0, len(documents[document])
        while start < size:
            length = min(size - start, window - filled)
            pieces.append((document, start, length, sequence, filled))
            start, filled = start + length, filled + length
            if filled == window:
                sequence, filled = sequence + 1, 0

    for document in range(len(documents)):
        if not unused[document]:
            continue
        place(document)
        seed: int | None = document
        while filled and seed is not None:
            current, neighbours, seed = sequence, index.neighbours(seed, unused), None
            for neighbour in neighbours:
                place(int(neighbour))
                if sequence != current:  # the window is full, and what was cut off seeds the next one
                    seed = int(neighbour)
                    break
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = 2,
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of all document rows, packed into sequences of at most ``window`` ids.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and the
    piece's ``ids`` as little-endian unsigned 32-bit values. Null and empty
    texts consist of ``end_id`` alone; a repeated row is packed like any other.
    Each task packs about ``shard_tokens`` ids.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = word_tokenizer(definition)
    dtype, vocabulary = tokenizer.dtype, max(tokenizer.vocabulary, end_id + 1)
    tokens = stage(tokenize(docs, definition, end_id), scratch_path(spark, "packing-tokens"))
    totals = tokens.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens")).first()
    counts = _document_counts(tokens, dtype, vocabulary)
    rarity = np.log(1 + (totals["documents"] - counts + 0.5) / (counts + 0.5)).astype(np.float32)
    shards = max(1, -(-totals["tokens"] // shard_tokens))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("n_tokens", "ascending")])
        documents = [np.frombuffer(value.as_buffer(), dtype) for value in rows.column("tokens")]
        shard = rows.column("shard")[0].as_py()
        at, start, length, sequence, offset = np.array(pack_shard(documents, rarity, window), np.int64).T
        ids = [documents[document][low:low + size].astype("<u4").tobytes()
               for document, low, size in zip(at, start, length, strict=True)]
        return pa.table([rows.column("doc_id").take(pa.array(at)), start, length, rows.column("n_tokens").take(pa.array(at)),
                         sequence + (shard << 32), offset, pa.array(ids, pa.binary())], schema=PIECES)

    return (_dealt(tokens, dtype, rarity, totals["documents"], shards).groupBy("shard")
            .applyInArrow(pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
