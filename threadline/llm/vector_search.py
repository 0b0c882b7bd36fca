"""Nearest neighbours by a block matrix join with quantisation error bounds.

Queries and candidates are dealt into blocks, and every query block meets
every candidate block once. Inside a tile, vectors are compared as 8-bit
integers; the rounding error of each vector bounds how far the product can be
from the true cosine. Only pairs that the bound leaves a chance are computed
in double precision. Tiles keep each query's best few, which are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2_048
CANDIDATE_BLOCK = 16_384
PRODUCT_ROWS = 256


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 values with a scale per row, and the length of each row's rounding error."""
    units = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    scales = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    errors = units - codes * scales[:, None]
    return codes, scales, np.sqrt((errors * errors).sum(axis=1))


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each row pair in double precision, summed in component order so that equal vectors tie."""
    product, left_square, right_square = (np.zeros(len(left)) for _ in range(3))
    for place in range(left.shape[1]):
        product += left[:, place] * right[:, place]
        left_square += left[:, place] * left[:, place]
        right_square += right[:, place] * right[:, place]
    return product / (np.sqrt(left_square) * np.sqrt(right_square))


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest candidates of each query in one tile, as (query id, id, cosine)."""
    query_codes, query_scales, query_errors = _quantised(queries)
    codes, scales, errors = _quantised(vectors)
    wide = codes.T.astype(np.float32 if queries.shape[1] <= 1_000 else np.float64)  # exact for these integers
    found: list[tuple[int, int, float]] = []
    for low in range(0, len(queries), PRODUCT_ROWS):
        rows = slice(low, low + PRODUCT_ROWS)
        near = (query_codes[rows].astype(wide.dtype) @ wide) * query_scales[rows, None] * scales
        # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|
        doubt = query_errors[rows, None] + (1 + query_errors[rows, None]) * errors + 1e-6
        near[ids[None, :] == query_ids[rows, None]] = -np.inf
        lower = near - doubt
        keep = min(k, lower.shape[1]) - 1
        least = -np.partition(-lower, keep, axis=1)[:, keep]
        at_query, at = np.nonzero((near + doubt >= least[:, None]) & np.isfinite(near))
        exact = cosines(queries[low + at_query], vectors[at])
        borders = np.searchsorted(at_query, np.arange(near.shape[0] + 1))
        for row, (first, last) in enumerate(zip(borders, borders[1:], strict=False)):
            best = heapq.nsmallest(k, zip(-exact[first:last], ids[at[first:last]], strict=True))
            found += [(int(query_ids[low + row]), int(other), -float(score)) for score, other in best]
    return found


def _usable(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct ids with their vector in double precision, leaving out null, zero and non-finite vectors."""
    vector = F.col(vector_column).cast("array<double>")
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest candidates by cosine: query_id, rank, the id column and score.

    Ties go to the smaller id, and a query never finds its own id. Null and
    zero vectors and those with a null or non-finite component take no part;
    vectors of different lengths are not compared. An id that repeats counts
    once, with the smallest of its vectors.
    """
    asked = _usable(queries, id_column, vector_column)
    offered = _usable(candidates, id_column, vector_column)
    n_asked, n_offered = asked.count(), offered.count()
    query_blocks = max(1, -(-n_asked // QUERY_BLOCK))
    candidate_blocks = max(1, -(-n_offered // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    left = dealt(asked, "query_block", query_blocks, "candidate_block", candidate_blocks)
    right = dealt(offered, "candidate_block", candidate_blocks, "query_block", query_blocks)
    keys = ["width", "query_block", "candidate_block"]

    def matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
        column = table.column("vector").combine_chunks()
        return (table.column("id").to_numpy(),
                column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width))

    def compare(asked_rows: pa.Table, offered_rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if asked_rows.num_rows and offered_rows.num_rows:
            width = asked_rows.column("width")[0].as_py()
            found = tile_neighbours(*matrix(asked_rows, width), *matrix(offered_rows, width), k)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
