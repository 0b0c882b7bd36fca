"""Service-level measures over threads: unanswered openers, handovers, repeated contacts and customers waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadline.operators.rollups import week_start
from threadline.session import scratch_path, stage


def unanswered_openers_weekly(openers: DataFrame, chains: DataFrame) -> DataFrame:
    """Per Monday week of the opener: openers, those that got no reply in the data, and their share.

    ``openers`` carries ``tweet_id`` and ``created_at``; ``chains`` is the walk
    output with a ``conversation_id`` per opener. An opener is unanswered when
    its chain has only its own message. Openers without a time are left out.
    """
    answered = chains.where(F.col("turn_index") == 1).select("conversation_id").withColumn("_answered", F.lit(True))
    firsts = chains.where(F.col("turn_index") == 0).select("conversation_id", "tweet_id")
    tagged = firsts.join(answered, "conversation_id", "left").join(
        openers.select("tweet_id", "created_at"), "tweet_id")
    return (
        tagged.where(F.col("created_at").isNotNull())
        .groupBy(week_start("created_at").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("openers"),
             F.count_if(F.col("_answered").isNull()).alias("unanswered"))
        .withColumn("unanswered_share", F.col("unanswered") / F.col("openers"))
    )


def agent_handovers(turns: DataFrame) -> DataFrame:
    """Per first agent: conversations and how many a second support handle also answered."""
    per_conv = turns.where(F.col("speaker") == "agent").groupBy("conversation_id").agg(
        F.min_by("author_id", "turn_index").alias("agent_id"),
        F.count_distinct("author_id").alias("_handles"))
    return per_conv.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.count_if(F.col("_handles") > 1).alias("handed_over"),
    ).withColumn("handover_rate", F.col("handed_over") / F.col("conversations"))


SCORE_DIGITS = "decimal(9,4)"


def stock_replies(scored_turns: DataFrame) -> DataFrame:
    """Agent wordings used at least twice between two customer turns, and the mean change in sentiment across them.

    A wording is a turn's text with each run of digits as one '#'. Scores have
    four decimals and are summed as decimals, so changes that cancel out give 0.
    """
    chain = Window.partitionBy("conversation_id").orderBy("turn_index")
    around = [place("speaker").over(chain) == "customer" for place in (F.lag, F.lead)]
    score = F.col("sentiment").cast(SCORE_DIGITS)
    change = F.lead(score).over(chain) - F.lag(score).over(chain)
    between = scored_turns.withColumn("change", F.when((F.col("speaker") == "agent") & around[0] & around[1], change))
    return between.where("change is not null").groupBy(F.regexp_replace("text", "[0-9]+", "#").alias("template")).agg(
        F.count("*").alias("uses"), F.count_distinct("author_id").alias("agents"), F.sum("change").alias("total")).where(
        "uses > 1").select("template", "uses", "agents", (F.col("total").cast("double") / F.col("uses")).alias("avg_sentiment_change"))


REPEAT_DAYS = 7
DAY_MICROS = 86_400_000_000


def repeat_contacts(cf: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Per agent and intent: conversations, and those after which the customer came back with the same intent.

    A conversation is repeated if the same customer starts another one with
    the same intent, with any agent or none, later by at most ``days`` times 24
    hours. Conversations without agent, customer or start are not counted.

    Only the next later start matters, so one look ahead in the order of starts
    is enough; conversations that start together share the last one's look.
    """
    starts = cf.where(F.col("customer_id").isNotNull() & F.col("started_at").isNotNull()).select(
        "agent_id", "customer_id", "intent", F.unix_micros("started_at").alias("start"))
    matter = Window.partitionBy("customer_id", "intent")
    ahead = starts.withColumn("ahead", F.lead("start").over(matter.orderBy("start")))
    later = F.max("ahead").over(Window.partitionBy("customer_id", "intent", "start")) - F.col("start")
    repeated = F.coalesce((later > 0) & (later <= F.lit(days * DAY_MICROS)), F.lit(False))
    return ahead.withColumn("repeated", repeated).where(F.col("agent_id").isNotNull()).groupBy("agent_id", "intent").agg(
        F.count(F.lit(1)).alias("conversations"), F.count_if("repeated").alias("repeated"),
    ).withColumn("repeat_rate", F.col("repeated") / F.col("conversations"))


def customer_waits(turns: DataFrame) -> DataFrame:
    """``(agent_id, start, end)`` in microseconds for each time a customer waited for a reply.

    A wait runs from the first customer turn of a row of them to the agent turn
    behind it and belongs to that agent. Conversations share messages, so waits
    between the same two messages are one. Waits without both times, or whose
    end is not later than their start, are left out.
    """
    chain = Window.partitionBy("conversation_id").orderBy("turn_index")
    asks = (F.col("speaker") == "customer") & F.coalesce(F.lag("speaker").over(chain) != "customer", F.lit(True))
    began = turns.withColumn("asked", F.when(asks, F.struct("tweet_id", "created_at"))).withColumn("before", F.lag("speaker").over(chain))
    began = began.withColumn("asked", F.last("asked", ignorenulls=True).over(chain.rowsBetween(Window.unboundedPreceding, 0)))
    answers = began.where("speaker = 'agent' and before = 'customer' and created_at > asked.created_at")
    return answers.groupBy(F.col("asked.tweet_id").alias("asked_id"), F.col("tweet_id").alias("answer_id")).agg(
        F.first("author_id").alias("agent_id"), F.unix_micros(F.first("asked.created_at")).alias("start"),
        F.unix_micros(F.first("created_at")).alias("end")).select("agent_id", "start", "end")


def peak_waiting_by_day(turns: DataFrame) -> DataFrame:
    """Per agent and UTC day with a new wait: waits begun, and the most customers waiting at once when one began.

    Starts count up and ends count down in the order of time. The sum runs
    within an agent's hour, from the number still waiting when the hour began,
    so that a busy agent's waits are spread over many tasks.
    """
    hour = F.floor(F.col("moment") / F.lit(DAY_MICROS // 24)).alias("hour")
    moments = customer_waits(turns).select("agent_id", F.inline(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col("end").alias("moment"), F.lit(0).alias("begun"), F.lit(1).alias("ended"))))).groupBy(
        "agent_id", "moment").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended")).select("*", hour)
    moments = stage(moments, scratch_path(turns.sparkSession, "waiting-moments"))
    change = F.col("begun") - F.col("ended")
    hours = Window.partitionBy("agent_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("agent_id", "hour").agg(F.sum(change).alias("change")).select(
        "agent_id", "hour", F.coalesce(F.sum("change").over(hours), F.lit(0)).alias("carried"))
    within = Window.partitionBy("agent_id", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    waiting = moments.join(carried, ["agent_id", "hour"]).withColumn("waiting", F.col("carried") + F.sum(change).over(within))
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return waiting.where("begun > 0").groupBy("agent_id", day.alias("day")).agg(
        F.sum("begun").alias("waits"), F.max("waiting").alias("peak_waiting"))
