"""Near-duplicate documents: a similarity join on word n-grams through count vectors.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 75 %. Shingles are hashed into groups, and a document
is the point of its group counts. The overlap of two sets is at most the sum
of the smaller count in each group, so points bound it without the sets.

Which points to compare follows from the shingles themselves. In any fixed
order of all shingles, two similar sets share one of their first quarter. That
order puts rare shingles first, so common passages bring few documents
together. Where many documents still share a shingle, they are first compared
with a few of them; those left apart are searched in an R-tree of the points.
Pairs that the bound lets through are verified on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from threadline.llm.arrays import mix, sequence_hashes, slices, text_bytes, text_sums, word_hashes, word_spans
from threadline.llm.components import connected_components
from threadline.session import Scratch

SHINGLE_WORDS = 5
PERCENT = 75
GROUP_BITS = 10
SKETCH_BITS = 18
FULL_COUNT = 255
LEAF = 16
FEW = 2
FILTER_BITS = 24
BLOCK_ROWS = 8192

PREPARED = "doc_id long, n_shingles long, twin_a long, twin_b long, point binary, keys array<long>"


def _all_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts and the text that each belongs to, short texts last."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, fold_case=True)
    owners = np.repeat(np.arange(len(texts)), np.diff(firsts))
    places = np.flatnonzero(np.arange(len(words)) + SHINGLE_WORDS <= firsts[1:][owners])
    found, own = [sequence_hashes(words, SHINGLE_WORDS)[places] if len(places) else np.empty(0, np.uint64)], [owners[places]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(np.diff(firsts) == size)
        if len(short):
            whole = sequence_hashes(words, size)[firsts[short]]
            found.append(mix(whole + np.uint64(size)))
            own.append(short)
    return np.concatenate(found), np.concatenate(own)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted within each, and where each text's set starts.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle; one without words has none.
    """
    shingles, own = _all_shingles(texts)
    order = np.lexsort((shingles, own))
    shingles, own = shingles[order], own[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (own[1:] != own[:-1])
    return shingles[new], np.searchsorted(own[new], np.arange(len(texts) + 1))


def _sketch(docs: DataFrame) -> np.ndarray:
    """How often shingles of each hash bucket occur in the corpus, as a rank that fits in 12 bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for low, high in slices(batch.column("text")):
                shingles, _ = _all_shingles(batch.column("text").slice(low, high - low))
                total += np.bincount((shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SKETCH_BITS)
    counts[rows["bucket"].to_numpy(int)] = rows["n"]
    return np.minimum(np.log2(counts + 1) * 90, 4095).astype(np.uint16)


def _prepared(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Set size, fingerprint, point and routing keys of every document; copies within a task share one set of keys."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for low, high in slices(batch.column("text")):
                part = batch.slice(low, high - low)
                shingles, firsts = shingle_sets(part.column("text"))
                sizes = np.diff(firsts)
                owners = np.repeat(np.arange(len(sizes)), sizes)
                twin_a, twin_b = (text_sums(mix(shingles + np.uint64(salt)), firsts).view(np.int64) for salt in (1, 2))
                groups = (shingles >> np.uint64(64 - GROUP_BITS)).astype(np.int64)
                counts = np.bincount((owners << GROUP_BITS) + groups, minlength=len(sizes) << GROUP_BITS)
                points = np.minimum(counts, FULL_COUNT).astype(np.uint8).reshape(len(sizes), -1)
                rank = ranks[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
                keys = (rank << np.uint64(52)) | (mix(shingles.copy()) >> np.uint64(12))
                keys = keys[np.lexsort((keys, owners))]
                needed = sizes - -(-PERCENT * sizes // 100) + 1
                routed = []
                named = part.column("doc_id").is_valid().to_pylist()  # rows without an id are linked with nothing
                for row, twin in enumerate(zip(twin_a.tolist(), twin_b.tolist(), strict=True)):
                    first = named[row] and sizes[row] > 0 and twin not in seen
                    if named[row]:
                        seen.add(twin)
                    routed.append(keys[firsts[row]:firsts[row] + needed[row]].view(np.int64) if first else [])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(twin_a), pa.array(twin_b),
                     pa.array([point.tobytes() for point in points], pa.binary()), pa.array(routed, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "twin_a", "twin_b", "point", "keys"])

    return docs.mapInArrow(prepare, PREPARED)


def _points(column: pa.Array) -> np.ndarray:
    counts = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), 1 << GROUP_BITS).astype(np.int32)
    counts[counts == FULL_COUNT] = 1 << 20  # a count that did not fit bounds nothing
    return counts


def _may_link(overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes with at most this overlap can reach the similarity."""
    overlap = np.minimum(overlap, np.minimum(size_a, size_b))
    return (100 + PERCENT) * overlap >= PERCENT * (size_a + size_b)


class PointTree:
    """R-tree over points of group counts: nodes hold the largest count per group and their range of set sizes."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.order = np.lexsort((points.argmax(axis=1), sizes))
        self._levels = [(points[self.order], sizes[self.order], sizes[self.order])]
        while len(self._levels[-1][0]) > LEAF:
            tops, least, most = self._levels[-1]
            cuts = np.arange(0, len(tops), LEAF)
            self._levels.append((np.maximum.reduceat(tops, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts)))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Positions of all points whose set may be similar to the given one."""
        places = np.arange(len(self._levels[-1][0]))
        for level in range(len(self._levels) - 1, -1, -1):
            tops, least, most = self._levels[level]
            overlap = np.minimum(tops[places], point).sum(axis=1)
            best = np.clip(np.minimum(overlap, size), least[places], most[places])  # the size at which this overlap links most easily
            places = places[_may_link(overlap, best, np.full(len(places), size))]
            if level:
                below = (places[:, None] * LEAF + np.arange(LEAF)).ravel()
                places = below[below < len(self._levels[level - 1][0])]
        return self.order[places]


def _sharing(prepared: DataFrame) -> DataFrame:
    """Documents that share a routing key: key, node, size, how many share it and the document's place among them."""
    rows = prepared.select(F.explode("keys").alias("key"), F.col("doc_id").alias("node"), F.col("n_shingles").cast("int").alias("size"))
    same = Window.partitionBy("key")
    return (rows.withColumn("sharing", F.count("*").over(same)).where("sharing > 1")
            .withColumn("place", F.row_number().over(same.orderBy(F.xxhash64("node"), "node"))))


def _near_sizes(size: str, other: str):
    return F.expr(f"100 * least({size}, {other}) >= {PERCENT} * greatest({size}, {other})")


def _candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) under keys that two documents share, and of every document with a few others under other keys.

    The number of these others grows with the logarithm of how many share the
    key, so that few members of a large group of near copies are left apart.
    """
    few = shared.where(F.col("sharing") <= FEW).groupBy("key").agg(F.collect_list(F.struct("node", "size")).alias("nodes"))
    centres = shared.where((F.col("sharing") > FEW) & (F.col("place") <= F.greatest(F.lit(1), F.log2("sharing") - 2))).groupBy("key").agg(
        F.collect_list(F.struct("node", "size")).alias("nodes"))
    pairs = few.select("nodes", F.explode("nodes").alias("one")).unionByName(
        shared.where(F.col("sharing") > FEW).join(centres, "key").select("nodes", F.struct("node", "size").alias("one")))
    return (pairs.select("one", F.explode("nodes").alias("other")).where("one.node <> other.node")
            .where(_near_sizes("one.size", "other.size"))
            .select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")).distinct())


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def _named(table: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows of ``table`` whose doc_id occurs in ``nodes``, and few others.

    Ids are looked up in a bitmap of fixed size, so that most rows that
    nobody needs stay out of the joins that follow.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(1 << FILTER_BITS)) + 1  # Spark counts the values of bitmaps from 1
    bitmap = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in nodes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect():
        low = (row.part - 1) * len(row.bits)
        bitmap[low:low + len(row.bits)] = np.frombuffer(row.bits, np.uint8)

    def is_named(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return table.where("doc_id is not null").where(
        F.arrow_udf(is_named, BooleanType())(F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))))


def _bounded(pairs: DataFrame, prepared: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs whose points allow the similarity, without exact copies, which are linked already."""

    def allowed(point_a: pa.Array, point_b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        if not len(point_a):
            return pa.array([], pa.bool_())
        overlap = np.minimum(_points(point_a), _points(point_b)).sum(axis=1)
        return pa.array(_may_link(overlap, size_a.to_numpy(), size_b.to_numpy()))

    pairs = scratch.write("near-candidates", pairs)
    points = _named(prepared.select("doc_id", "point", "n_shingles", "twin_a", "twin_b"), _ends(pairs))
    for side in "ab":
        pairs = pairs.join(points.select(F.col("doc_id").alias(side), F.col("point").alias(f"point_{side}"),
                                         F.col("n_shingles").alias(f"size_{side}"),
                                         F.struct("twin_a", "twin_b").alias(f"twin_{side}")), side)
    return pairs.where("twin_a <> twin_b").where(F.arrow_udf(allowed, BooleanType())("point_a", "point_b", "size_a", "size_b")).select("a", "b").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs whose whole shingle sets reach the similarity."""
    pairs = scratch.write("near-pairs", pairs)

    def similar(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        found = []
        for row in range(len(texts_a)):
            sets = [shingle_sets(texts.slice(row, 1))[0] for texts in (texts_a, texts_b)]
            common = len(np.intersect1d(*sets, assume_unique=True))
            found.append(100 * common >= PERCENT * (len(sets[0]) + len(sets[1]) - common))
        return pa.array(found, pa.bool_())

    texts = scratch.write("near-texts", _named(docs, _ends(pairs)))
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.where(F.arrow_udf(similar, BooleanType())("text_a", "text_b")).select("a", "b").distinct()


def _pairs_left(shared: DataFrame, prepared: DataFrame, components: DataFrame, scratch: Scratch,
                block_rows: int) -> DataFrame:
    """Pairs under widely shared keys that the points allow and that are not connected yet.

    Keys of one passage are shared by much the same documents, and so mostly
    have the same first one. All keys with that first document are searched
    together, or each pair would come up once for every word of the passage.
    Where these are more than ``block_rows`` documents, they are dealt into
    blocks and each task searches two of them, so that no task holds all.
    """
    dense = (shared.where(F.col("sharing") > FEW).select("key", "node", "place")
             .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    apart = dense.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                     F.min_by("node", "place").alias("first")).where("low < high")
    rows = scratch.write("near-apart", dense.join(apart.select("key", "first"), "key")
                         .select("first", "node", "component").distinct())
    blocks = rows.groupBy("first").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = (rows.join(blocks, "first").select("*", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("met"))
             .select("first", "node", "component", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high")))
    rows = dealt.join(_named(prepared.select("doc_id", "point", "n_shingles"), rows).select(
        F.col("doc_id").alias("node"), "point", F.col("n_shingles").alias("size")), "node")

    def search(rows: pa.Table) -> pa.Table:
        nodes, parts, sizes = (rows.column(name).to_numpy() for name in ("node", "component", "size"))
        points = _points(rows.column("point").combine_chunks())
        tree = PointTree(points, sizes)
        largest = np.unique(parts, return_inverse=True, return_counts=True)
        outside = np.flatnonzero(largest[1] != largest[2].argmax())  # any pair left has an end outside the largest part
        found = {(min(nodes[row], nodes[other]), max(nodes[row], nodes[other]))
                 for row in outside for other in tree.search(points[row], sizes[row]) if parts[row] != parts[other]}
        a, b = zip(*found, strict=True) if found else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("first", "low", "high").applyInArrow(search, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) of every document row.

    ``docs`` has doc_id and text. Null texts and texts without words have no
    shingles and are linked with nothing. Rows that share a doc_id share a
    component; a row without doc_id has none. ``block_rows`` bounds the
    documents that a task searches together, not the result.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = scratch.write("near-keyed", _prepared(docs, _sketch(docs)))
    shared = scratch.write("near-keys", _sharing(keyed))
    prepared = scratch.write("near-points", keyed.drop("keys"))
    scratch.remove("near-keyed")
    twins = prepared.where("n_shingles > 0 and doc_id is not null").select("doc_id", "twin_a", "twin_b")
    first = twins.groupBy("twin_a", "twin_b").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    copies = twins.join(first, ["twin_a", "twin_b"]).select(F.col("doc_id").alias("a"), "b")
    links = copies.unionByName(_verified(_bounded(_candidate_pairs(shared), prepared, scratch), docs, scratch))
    components = scratch.write("near-groups", connected_components(links))
    left = scratch.write("near-left", _pairs_left(shared, prepared, components, scratch, block_rows))
    scratch.remove("near-keys", "near-apart", "near-candidates", "near-texts", "near-pairs")
    if not left.isEmpty():
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.unionByName(_verified(left, docs, scratch)))
        scratch.remove("near-texts", "near-pairs", "near-groups")
    scratch.remove("near-left")
    return (prepared.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
