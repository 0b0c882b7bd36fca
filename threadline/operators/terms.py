"""Words that customers' opening messages begin to use more often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.operators.rollups import week_start
from threadline.operators.threading import is_opener

TERM_PATTERN = r"[\p{L}']+"
TOP_TERMS = 20


def opener_terms(clean: DataFrame) -> DataFrame:
    """``(week_start, terms)``: the distinct lower-cased words of each opening message that has a time."""
    runs = F.filter(F.regexp_extract_all("clean_text", F.lit(TERM_PATTERN), 0), lambda run: run.rlike(r"\p{L}"))
    return clean.where(is_opener() & F.col("created_at").isNotNull()).select(
        week_start("created_at").alias("week_start"), F.array_distinct(F.transform(runs, F.lower)).alias("terms"))


def emerging_terms(clean: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Per Monday week, the ``top`` words whose share of opening messages rose most against all earlier weeks.

    The score is the log-likelihood ratio of a word's two counts against one
    common share. The first week has nothing to compare with and no rows.

    Words are counted by week first, so what is shuffled and compared afterwards
    has one row for each word and week, however often a word occurs.
    """
    openers = opener_terms(clean)
    earlier = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)  # one row per week
    weeks = openers.groupBy("week_start").agg(F.count(F.lit(1)).alias("n")).withColumn("m", F.sum("n").over(earlier))
    before = Window.partitionBy("term").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = openers.select("week_start", F.explode("terms").alias("term")).groupBy("week_start", "term").agg(
        F.count(F.lit(1)).alias("a")).withColumn("b", F.coalesce(F.sum("a").over(before), F.lit(0)))
    a, b, n, m = (F.col(name).cast("double") for name in "abnm")
    p = (a + b) / (n + m)
    score = 2 * (a * F.log(a / (n * p)) + F.when(b > 0, b * F.log(b / (m * p))).otherwise(0.0))
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "abnm"}
    risen = counts.join(F.broadcast(weeks.where("m > 0")), "week_start").where(exact["a"] * exact["m"] > exact["b"] * exact["n"])
    best = Window.partitionBy("week_start").orderBy(F.col("score").desc(), "term")
    return risen.withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "week_start", "rank", "term", F.col("a").alias("messages"), F.col("b").alias("earlier_messages"), "score")
