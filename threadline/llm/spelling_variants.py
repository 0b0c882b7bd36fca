"""Words of a corpus grouped with the more common words they are one letter away from.

Two words one inserted, deleted or replaced letter apart share either their
first or their last half, half of the shorter one's length. Words are therefore
dealt by both halves, in a group of each length with the words one letter
longer. Within a group, letter counts of its words form a matrix; NumPy
products of its blocks give the squared distance of all pairs, and only pairs
at most two apart go on to a letter by letter comparison. Groups beyond
``BLOCK_WORDS`` are compared in pairs of blocks, each a unit of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.session import scratch_path, stage

MIN_LETTERS = 5
MIN_COUNT = 3
TIMES_COMMONER = 2
MAX_DISTANCE = 2
BLOCK_WORDS = 2048
TASK_ROWS = 1 << 16
COMPARE_BYTES = 1 << 24
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every whole run of at least ``MIN_LETTERS`` Latin letters; A-Z become a-z.

    A null text has no runs.
    """
    pattern = f"[{LETTERS}]{{{MIN_LETTERS},}}"
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(pattern), 0)).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words long and common enough to be compared."""
    return words.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def _halves(counted: DataFrame) -> DataFrame:
    """Each word in its groups: by first and by last half, as a word of the group's length and as a longer one."""
    length = F.char_length("word")

    def half(size: Column, longer: bool, last: bool) -> Column:
        letters = F.right("word", F.floor(size / 2)) if last else F.left("word", F.floor(size / 2))
        return F.struct(size.alias("size"), F.lit(last).alias("last"), letters.alias("half"), F.lit(longer).alias("longer"))

    groups = F.array(half(length, False, False), half(length, False, True), half(length - 1, True, False), half(length - 1, True, True))
    return counted.select("word", "n", F.explode(groups).alias("group")).where(f"group.size >= {MIN_LETTERS}").select("word", "n", "group.*")


def _work_units(halves: DataFrame) -> DataFrame:
    """Rows of each group with ``unit``; groups beyond ``BLOCK_WORDS`` become one unit for each pair of blocks."""
    key = ["size", "last", "half"]
    sizes = halves.groupBy(*key).agg(F.count("*").alias("rows"), F.count_if("longer").alias("longer_rows")).where(
        "rows > 1 and rows > longer_rows")
    blocks = F.ceil(F.col("rows") / BLOCK_WORDS).cast("int")
    block = F.pmod(F.xxhash64("word"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))
    return halves.join(sizes, key).select("word", "n", "size", "last", "longer", "half", block.alias("block"),
                                          F.explode(pairs).alias("pair")).select(
        "word", "n", "size", "last", "longer", F.xxhash64("half", "pair").alias("unit"), "block",
        (F.col("pair.low") != F.col("pair.high")).alias("crossed"))


def _one_edit(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether rows of letters are one edit apart; ``second`` has as many columns or one more."""
    size, extra = first.shape[1], second.shape[1] - first.shape[1]
    alike = np.logical_and.accumulate(first == second[:, :size], axis=1).sum(1)
    alike_back = np.logical_and.accumulate(first[:, ::-1] == second[:, extra:][:, ::-1], axis=1).sum(1)
    return alike + alike_back >= size if extra else alike + alike_back == size - 1


def _letters(words: list[str], size: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), size)


def _letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts for each word."""
    joined = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    owners = np.repeat(np.arange(len(words)), [len(word) for word in words])
    used, letters = np.unique(joined, return_inverse=True)
    return np.bincount(owners * len(used) + letters, minlength=len(words) * len(used)).reshape(len(words), len(used)).astype(np.float32)


def _close_pairs(counts: np.ndarray, norms: np.ndarray, longer: np.ndarray, block: np.ndarray, crossed: bool) -> tuple[np.ndarray, ...]:
    """Row pairs of one unit whose letter counts are at most two apart; pairs of two longer words belong to another group."""
    rows = np.flatnonzero(~longer)
    distances = norms[rows, None] + norms[None] - 2 * (counts[rows] @ counts.T)
    left, right = np.nonzero(distances <= MAX_DISTANCE)
    left = rows[left]
    kept = (left < right) | longer[right]
    if crossed:  # pairs inside a block are compared in that block's own unit
        kept &= block[left] != block[right]
    return left[kept], right[kept]


def _compare(batch: pa.Table) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair among the units of one task."""
    table = batch.sort_by([("size", "ascending"), ("unit", "ascending"), ("last", "ascending")])
    sizes, units, last, longer, block, crossed, n = (
        table.column(name).to_numpy() for name in ("size", "unit", "last", "longer", "block", "crossed", "n"))
    changed = (np.diff(units) != 0) | (np.diff(sizes) != 0) | (last[1:] != last[:-1])
    borders = np.concatenate([[0], np.flatnonzero(changed) + 1, [len(units)]])
    words = table.column("word").to_pylist()
    by_size = np.searchsorted(sizes[borders[:-1]], np.unique(sizes), "left").tolist() + [len(borders) - 1]
    for first_unit, end_unit in zip(by_size[:-1], by_size[1:], strict=True):
        low, high = borders[first_unit], borders[end_unit]
        size = int(sizes[low])
        lefts, rights, held = [], [], 0
        for start, end in zip(borders[first_unit:end_unit], borders[first_unit + 1:end_unit + 1], strict=True):
            if end - start > 1:
                counts = _letter_counts(words[start:end])
                left, right = _close_pairs(counts, (counts**2).sum(1), longer[start:end], block[start:end], crossed[start])
                lefts.append(left + start)
                rights.append(right + start)
                held += len(left)
            if held * size > COMPARE_BYTES or end == high:
                yield from _near(words, n, last, longer, lefts, rights, size)
                lefts, rights, held = [], [], 0


def _near(words: list[str], n: np.ndarray, last: np.ndarray, longer: np.ndarray, lefts: list, rights: list,
          size: int) -> Iterator[pa.RecordBatch]:
    left, right = (np.concatenate([np.empty(0, np.int64), *rows]) for rows in (lefts, rights))
    for extra in (0, 1):
        picked = longer[right] == bool(extra)
        step = max(1, COMPARE_BYTES // size)
        for low in range(0, int(picked.sum()), step):
            one, other = left[picked][low:low + step], right[picked][low:low + step]
            first = _letters([words[row] for row in one], size)
            second = _letters([words[row] for row in other], size + extra)
            near = _one_edit(first, second)
            # Pairs alike in both halves meet twice; they count in the group of their first half.
            half = size // 2
            near &= ~last[one] | (first[:, :half] != second[:, :half]).any(1)
            one, other = one[near], other[near]
            found = np.concatenate([one, other]), np.concatenate([other, one])
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[row] for row in found[0]], pa.string()), pa.array([words[row] for row in found[1]], pa.string()),
                 pa.array(n[found[1]], pa.int64())], ["word", "near", "near_n"])


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``counted`` that are one edit apart, in both directions."""
    units = stage(_work_units(_halves(counted)), scratch_path(counted.sparkSession, "spelling-units"))
    tasks = units.count() // TASK_ROWS + 1

    def compare(batch: pa.Table) -> pa.Table:
        found = list(_compare(batch))
        return pa.Table.from_batches(found, pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]))

    return units.groupBy(F.pmod(F.xxhash64("size", "last", "unit"), F.lit(tasks)).alias("task")).applyInArrow(
        compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each word by following forms.

    Each round doubles the steps taken. Every form is at least twice as common
    as its word, so a path is shorter than the bits of the largest count.
    """
    spark = forms.sparkSession
    reached = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        reached = stage(reached, scratch_path(spark, "spelling-roots"))
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(onward, "root", "left")
        if moved.where("next is not null").isEmpty():
            return reached
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_forms(words: DataFrame) -> DataFrame:
    """Each word's more common form and the root of its group.

    ``words`` has one row for each occurrence in a column ``word`` of Latin
    letters up to U+00FF; other columns are ignored. Words shorter than
    ``MIN_LETTERS`` or rarer than ``MIN_COUNT`` and null words take no part.
    ``form`` is the most common word one edit away (ties: the first in code
    point order) if it is at least ``TIMES_COMMONER`` times as common, else
    null; ``root`` is the last word on the path of forms. ``n`` and ``form_n``
    count occurrences, ``n_near`` the words one edit away.
    """
    spark = words.sparkSession
    counted = stage(count_words(words), scratch_path(spark, "word-counts"))
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= TIMES_COMMONER * F.col("n")
    forms = stage(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")), scratch_path(spark, "spelling-forms"))
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
