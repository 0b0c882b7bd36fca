"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by a hash and laid end to end, then cut
into blocks of equally many words. Slot t of the mix belongs to the source
into whose share of [0, 1) the t-th golden-ratio point falls, so every
stretch of the mix holds the sources close to their weights. A source's r-th
slot takes its r-th block; a source that runs out starts again. Slots in order,
and the pieces of documents in order of their place in the slot, are the mix.
"""

from __future__ import annotations

import re
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from threadline.llm.arrays import slices, text_bytes, word_spans
from threadline.session import scratch_path, stage

BLOCK_WORDS = 4_096
MAX_PASSES = 2
ORDER_BITS = 12
POINT_RANGE = 1 << 32
GOLDEN_STEP = 2_654_435_769
CELLS = 4_096
SEED = 11
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Words of each text; 0 for null."""
    counts: list[int] = []
    for low, high in slices(texts):
        _, _, firsts = word_spans(*text_bytes(texts.slice(low, high - low)))
        counts += (firsts[1:] - firsts[:-1]).tolist()
    return pa.array(counts, pa.int64())


def first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    """Each text up to the end of its ``counts``-th word; texts with no more words stay whole."""
    found = []
    for text, count in zip(texts.to_pylist(), counts.to_pylist(), strict=True):
        last = next(islice(WORD.finditer(text), count - 1, None), None)
        found.append(text[:last.end()] if last and WORD.search(text, last.end()) else text)
    return pa.array(found, pa.string())


def source_targets(sources: DataFrame, total_share: float, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` words to ``sources`` (source_no, source_size, weight).

    The mix holds ``total_share`` of all words, shared by weight. A source is
    taken at most ``max_passes`` times; what exceeds that is shared again
    among the others. Sorted by the level at which each source is used up,
    the first one that the common level does not use up fixes the level.
    """
    by_level = Window.orderBy("full_at", "source_no")
    everything = Window.partitionBy()
    return (sources
            .withColumn("most", (F.lit(max_passes) * F.col("source_size")).cast("double"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("wanted", F.lit(total_share) * F.sum("source_size").over(everything))
            .withColumn("left_words", F.col("wanted") - F.sum("most").over(by_level) + F.col("most"))
            .withColumn("left_weight", F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight"))
            .withColumn("level", F.col("left_words") / F.col("left_weight"))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
            .drop("most", "full_at", "wanted", "left_words", "left_weight", "level"))


def _running(rows: DataFrame, bucket: Column, order: list[str], value: Column) -> DataFrame:
    """Add ``row_no`` and ``before``: the sum of ``value`` over earlier rows of the same source.

    Sums run inside buckets, and bucket totals run over the buckets, so that
    a source with most of the rows is still spread over many tasks.
    """
    rows = rows.withColumn("order_bucket", bucket).withColumn("value", value)
    totals = rows.groupBy("source_no", "order_bucket").agg(F.sum("value").alias("bucket_total"))
    earlier = Window.partitionBy("source_no").orderBy("order_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "order_bucket", F.coalesce(F.sum("bucket_total").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source_no", "order_bucket").orderBy(*order)
    numbered = (rows.withColumn("row_no", F.row_number().over(inside))
                .withColumn("inside", F.sum("value").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("value")))
    return (numbered.join(totals, ["source_no", "order_bucket"])
            .withColumn("before", F.col("start") + F.col("inside")).drop("start", "inside", "value"))


def slot_schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per slot: ``slot``, ``source_no``, ``pass_no``, ``block`` and the ``words`` taken from the block's start.

    ``sources`` has source_no, source_size and target. Every source gets
    exactly the slots that its target needs: the few that the points leave
    out close the schedule, surplus ones are dropped. No two slots have the
    same number, and numbers of dropped ones are not used again.
    """
    plan = (sources.withColumn("goal", F.floor("target")).where("goal > 0")
            .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("full_passes", F.floor(F.col("goal") / F.col("source_size")))
            .withColumn("slots", F.col("full_passes") * F.col("blocks")
                        + F.ceil((F.col("goal") % F.col("source_size")) / block_words)))
    ordered = Window.orderBy("source_no")
    everything = Window.partitionBy()
    plan = (plan.withColumn("high", F.sum("slots").over(ordered) / F.sum("slots").over(everything) * POINT_RANGE)
            .withColumn("low", F.coalesce(F.lag("high").over(ordered), F.lit(0.0))))
    total, sources_end = plan.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.coalesce(F.max("source_no") + 1, F.lit(1))).first()
    width = POINT_RANGE // CELLS
    shares = plan.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") / width), F.least(F.floor(F.col("high") / width), F.lit(CELLS - 1)))).alias("cell"))
    points = plan.sparkSession.range(total).select(
        F.col("id").alias("slot"), ((F.col("id") % (1 << 31) + 1) * GOLDEN_STEP % POINT_RANGE).alias("point"))
    hits = (points.withColumn("cell", F.floor(F.col("point") / width)).join(shares, "cell")
            .where("point >= low and point < high").select("slot", "source_no"))
    ranked = _running(hits, F.floor(F.col("slot") / 16_384), ["slot"], F.lit(1)).select(
        "slot", "source_no", F.col("before").alias("rank"))
    counts = ranked.groupBy("source_no").agg(F.count("*").alias("given"))
    missing = (plan.join(counts, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
               .where("given < slots")
               .select("source_no", "given", F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank"))
               .select((total + (F.col("rank") - F.col("given")) * sources_end + F.col("source_no")).alias("slot"), "source_no", "rank"))
    return (ranked.unionByName(missing).join(plan, "source_no").where("rank < slots")
            .withColumn("pass_no", F.floor(F.col("rank") / F.col("blocks")))
            .withColumn("block", F.col("rank") % F.col("blocks"))
            .withColumn("words", F.least(
                F.lit(block_words), F.col("source_size") - F.col("block") * block_words,
                F.col("goal") - F.col("pass_no") * F.col("source_size") - F.col("block") * block_words))
            .select("slot", "source_no", "pass_no", "block", "words"))


def mix_documents(docs: DataFrame, weights: DataFrame, total_share: float = 1.5,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where each document row stands in the mix, and how many of its words every pass takes.

    ``docs`` has doc_id, text and source; ``weights`` has source (null counts
    as a source of its own) and a positive weight, one row per source.
    Returns doc_id, size, source_size, target, ``passes``: an array of the
    words taken in the first pass, in the second and so on, empty when none
    are, and ``pieces``: which words of the document (``start``, ``words``)
    stand in which ``slot``, after how many other words of it (``place``).
    All pieces by slot and place are the mix. A document is taken from its
    start. Null and empty texts have size 0 and are never taken; repeated rows
    count each for itself. The same input gives the same mix.
    """
    spark = docs.sparkSession
    sized = stage(docs.select("doc_id", "source", count_words("text").alias("size")), scratch_path(spark, "mix-sizes"))
    numbered = weights.select(F.col("source").alias("weighed"), F.col("weight").cast("double").alias("weight")).withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("weighed").asc_nulls_last())))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage(source_targets(
        totals.join(numbered, F.col("source").eqNullSafe(F.col("weighed"))).drop("weighed"), total_share),
        scratch_path(spark, "mix-sources"))
    named = sources.select(F.col("source").alias("named"), "source_no")
    key = F.xxhash64("doc_id", F.lit(SEED))
    laid = _running(sized.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named").withColumn("key", key),
                    F.shiftrightunsigned("key", 64 - ORDER_BITS), ["key", "doc_id", "size"],
                    F.col("size"))
    pieces = laid.select("*", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("before") / block_words), F.floor((F.col("before") + F.col("size") - 1) / block_words)))).alias("block"))
    start = F.greatest(F.col("before") - F.col("block") * block_words, F.lit(0))
    end = F.least(F.col("before") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    row = ["source_no", "order_bucket", "row_no", "doc_id", "size"]
    piece = F.struct((F.col("block") * block_words + start - F.col("before")).alias("start"), "slot", start.alias("place"),
                     F.col("taken").alias("words"))
    taken = (pieces.join(slot_schedule(sources, block_words), ["source_no", "block"], "left")
             .withColumn("taken", F.greatest(F.least(end, F.coalesce("words", F.lit(0))) - start, F.lit(0)))
             .groupBy(*row, "pass_no")
             .agg(F.sum("taken").alias("taken"), F.array_sort(F.collect_list(F.when(F.col("taken") > 0, piece))).alias("pieces")))
    passes = taken.groupBy(*row).agg(
        F.array_sort(F.collect_list(F.when(F.col("taken") > 0, F.struct("pass_no", "taken", "pieces")))).alias("passes"))
    return passes.join(sources.select("source_no", "source_size", "target"), "source_no").select(
        "doc_id", "size", "source_size", "target", F.col("passes.taken").alias("passes"),
        F.flatten("passes.pieces").alias("pieces"))


def mixed_texts(docs: DataFrame, weights: DataFrame, total_share: float = 1.5,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix in its order: a row of ``docs`` for each pass that takes it, its text cut to the words taken.

    A document that goes on in its source's next slot stays whole, at the place
    of its first word. Rows that share a doc_id are taken alike; rows without
    doc_id or text are not taken.
    """
    taken = (mix_documents(docs, weights, total_share, block_words).groupBy("doc_id").agg(F.max(F.struct("passes", "pieces")).alias("most"))
             .select(F.col("doc_id").alias("taken_id"), F.explode(F.arrays_zip(
                 F.col("most.passes").alias("words"), F.filter("most.pieces", lambda piece: piece["start"] == 0).alias("first"))).alias("part"))
             .select("taken_id", F.col("part.words").alias("taken_words"), "part.first.slot", "part.first.place"))
    rows = docs.where("text is not null").select(F.col("doc_id").alias("taken_id"), F.struct("*").alias("row"))
    cut = F.arrow_udf(first_words, StringType())("row.text", "taken_words")
    return rows.join(taken, "taken_id").orderBy("slot", "place", "taken_id").select(
        *[(cut if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns])
