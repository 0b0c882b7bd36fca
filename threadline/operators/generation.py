"""Batch text generation and the jobs built on it.

Generation calls a caller-supplied generator ``fn(prompt, max_tokens) -> str``
from Python workers over a table of prompts. Each task appends its replies to
one file of a reply store as they come, under a key made of the generator's
name, the token limit and the prompt. The results are read from that store.
A retried task goes on behind the last reply written before, and a later run
over the same store calls only for prompts without a reply.

Summary replies are parsed with strict JSON rules; Spark's JSON reader
accepts trailing text and single quotes, so validity is decided by Python's
parser in an Arrow-batched UDF.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline.functions.text import WS
from threadline.session import local_path, scratch_path, ship_by_value, stage

ship_by_value(__name__)

Generator = Callable[[str, int], str]

DEFAULT_MAX_TOKENS = 500
ANSWER_MAX_TOKENS = 600
MAX_CONCURRENT_CALLS = 8

SUMMARY_FIELDS = ["summary", "customer_problem", "root_cause", "suggested_resolution", "recommended_follow_up"]

ANSWER_PROMPT = (
    "{context}\n\nEach block above is a past support conversation and starts with its id.\n"
    "Task: reply to \"{question}\" in at most five sentences. Put the id of the conversation that backs a "
    "sentence in square brackets after it. Reply \"not covered\" if none does.\n"
)

ROOT_CAUSE_PROMPT = (
    "{table}\n\nTask: write one paragraph for each of the three categories whose final sentiment is lowest. "
    "Give its figures and the most plausible reason for them. Sentiment runs from -1 to 1, times are in seconds.\n"
)

SUMMARY_PROMPT = (
    "Task: summarize the support conversation below. Reply with nothing but a JSON object whose members are the "
    f"texts {', '.join(SUMMARY_FIELDS)}. Leave out what the conversation does not tell.\n\n"
)

# The key stands last, so a line that a lost task left unfinished has none.
_STORE_SCHEMA = "reply string, error string, run string, key string"


def _written_keys(folder: str, prefix: str) -> set[str]:
    """Keys of the whole lines in the store's files of that prefix."""
    keys = set()
    for name in os.listdir(folder):
        if name.startswith(prefix):
            with open(os.path.join(folder, name), encoding="ascii") as lines:
                keys.update(json.loads(line)["key"] for line in lines if line.endswith("\n"))
    return keys


def _calls(folder: str, run: str, generator: Generator, max_tokens: int) -> Callable:
    """Calls the generator for each prompt that earlier attempts of the same task have not stored; yields how many."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        prefix = f"{run}-{task.partitionId()}-"
        done = _written_keys(folder, prefix)
        with open(os.path.join(folder, f"{prefix}{task.taskAttemptId()}.json"), "w", encoding="ascii") as store:
            for batch in batches:
                for key, prompt in zip(batch["key"], batch["prompt"]):
                    if key in done:
                        continue
                    reply = error = None
                    try:
                        reply = generator(prompt, max_tokens)
                    except Exception as exc:  # the failure is kept as data
                        error = f"{type(exc).__name__}: {exc}"
                    store.write(json.dumps({"reply": reply and _whole_characters(reply), "error": error and _whole_characters(error),
                                            "run": run, "key": key}) + "\n")
                    store.flush()
                yield pd.DataFrame({"prompts": [len(batch)]})

    return call


def _stored_replies(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """``(key, error, reply)``: one row per key with a reply of any run or a failure of this one."""
    lines = spark.read.schema(_STORE_SCHEMA).json(f"file://{folder}").where(F.col("key").isNotNull())
    usable = lines.where(F.col("error").isNull() | (F.col("run") == run))
    return usable.groupBy("key").agg(F.min(F.struct("error", "reply")).alias("kept")).select("key", "kept.*")  # null errors first


def generate_text(prompts: DataFrame, generator: Generator, max_tokens: int = DEFAULT_MAX_TOKENS,
                  cache_dir: str | None = None, max_concurrency: int = MAX_CONCURRENT_CALLS) -> DataFrame:
    """``(prompt_id, prompt, reply, error)``: one stored generator reply per prompt.

    Equal prompts share one call. ``cache_dir`` holds the reply store and must
    be a folder that is mounted on every executor; by default a new one under
    the checkpoint folder. A failed call is made again by the next run.
    """
    spark = prompts.sparkSession
    cache = cache_dir or scratch_path(spark, "generated")
    folder, run = os.path.abspath(local_path(cache)), uuid.uuid4().hex
    os.makedirs(folder, exist_ok=True)
    name = getattr(generator, "__qualname__", type(generator).__qualname__)
    call = F.to_json(F.struct(F.lit(name).alias("generator"), F.lit(max_tokens).alias("max_tokens"), "prompt"))
    asked = stage(prompts.select("prompt_id", "prompt", F.sha2(call, 256).alias("key")), scratch_path(spark, "prompts"))
    unanswered = asked.join(_stored_replies(spark, folder, run).select("key"), "key", "left_anti")
    once = unanswered.select("key", "prompt").repartition(max_concurrency, "key").dropDuplicates(["key"])
    once.mapInPandas(_calls(folder, run, generator, max_tokens), "prompts long").agg(F.sum("prompts")).collect()
    replies = asked.join(_stored_replies(spark, folder, run), "key").select("prompt_id", "prompt", "reply", "error")
    return stage(replies, scratch_path(spark, "replies"))


def format_transcripts(turns: DataFrame) -> DataFrame:
    """One 'Customer: ' or 'Agent: ' line per turn, in chain order."""
    line = F.concat(F.when(F.col("speaker") == "customer", F.lit("Customer: ")).otherwise(F.lit("Agent: ")),
                    F.col("text"))
    ordered = F.array_sort(F.collect_list(F.struct("turn_index", line.alias("line"))))
    return turns.groupBy("conversation_id").agg(
        F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("transcript"))


class _Number(str):
    """A JSON number as it was written."""


class _Members(list):
    """Name and value of each member of a JSON object, in order, repeated names included."""


def _compact(value: object) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, _Members):
        return "{" + ",".join(f"{_compact(name)}:{_compact(member)}" for name, member in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_compact(item) for item in value) + "]"
    return json.dumps(value, ensure_ascii=False)


def _whole_characters(text: str) -> str:
    """The text with halves of surrogate pairs, as truncated escapes leave them, replaced by U+FFFD."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _parse_reply(reply: str | None) -> tuple:
    if reply is None:
        return (None,) * 5
    try:
        members = json.loads(reply.strip(), parse_constant=_reject_constant, parse_int=_Number, parse_float=_Number,
                             object_pairs_hook=_Members)
        if not isinstance(members, _Members):
            return (reply,) + (None,) * 4
        found = dict(members)
        values = [found.get(key) for key in SUMMARY_FIELDS]
        return tuple(None if value is None else _whole_characters(
            value if type(value) is str else _compact(value)) for value in values)
    except (ValueError, RecursionError):
        return (reply,) + (None,) * 4


def _reject_constant(name: str):
    raise ValueError(f"not strict JSON: {name}")


_SUMMARY_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in SUMMARY_FIELDS])


@F.pandas_udf(_SUMMARY_TYPE)
def _parse_replies(replies: pd.Series) -> pd.DataFrame:
    rows = [_parse_reply(r) for r in replies]
    return pd.DataFrame(rows, columns=SUMMARY_FIELDS)


def parse_summary_replies(replies: DataFrame) -> DataFrame:
    """Five summary fields per distinct reply; an unusable reply is kept whole as ``summary``."""
    distinct = replies.dropDuplicates(["reply_id"])
    return distinct.select("reply_id", _parse_replies(F.col("reply")).alias("_s")).select(
        "reply_id", *[F.col(f"_s.{f}").alias(f) for f in SUMMARY_FIELDS])


def summarize_conversations(replies: DataFrame, turns: DataFrame) -> DataFrame:
    """Each distinct reply with its conversation (by opener), transcript and parsed fields."""
    openers = turns.where(F.col("turn_index") == 0).select(
        F.col("tweet_id").alias("opener_tweet_id"), "conversation_id")
    transcripts = format_transcripts(turns)
    distinct = replies.dropDuplicates(["reply_id"])
    parsed = parse_summary_replies(distinct)
    return (
        distinct.select("reply_id", "opener_tweet_id")
        .join(openers, "opener_tweet_id", "left")
        .join(transcripts, "conversation_id", "left")
        .join(parsed, "reply_id")
        .select("reply_id", "conversation_id", "transcript", *SUMMARY_FIELDS)
    )


def generate_summaries(turns: DataFrame, generator: Generator, cache_dir: str | None = None,
                       max_concurrency: int = MAX_CONCURRENT_CALLS) -> DataFrame:
    """Per conversation: transcript, the five fields of the generator's summary, and the failure of a failed call."""
    prompts = format_transcripts(turns).select(
        F.col("conversation_id").alias("prompt_id"), F.concat(F.lit(SUMMARY_PROMPT), "transcript").alias("prompt"))
    replies = generate_text(prompts, generator, DEFAULT_MAX_TOKENS, cache_dir, max_concurrency).select(
        F.col("prompt_id").alias("conversation_id"),
        F.substr("prompt", F.lit(len(SUMMARY_PROMPT) + 1)).alias("transcript"), _parse_replies("reply").alias("_s"), "error")
    return replies.select("conversation_id", "transcript", *[F.col(f"_s.{f}").alias(f) for f in SUMMARY_FIELDS], "error")


def answer_questions(questions: DataFrame, hits: DataFrame, generator: Generator,
                     cache_dir: str | None = None, max_concurrency: int = MAX_CONCURRENT_CALLS) -> DataFrame:
    """Per distinct question: hit ids in rank order, a cited context and a generated answer."""
    distinct = questions.dropDuplicates(["question_id"]).select("question_id", "question")
    entry = F.format_string("[#%d] (%s): %s", "conversation_id", "intent", "full_text")
    per_q = hits.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.col("conversation_id").alias("id"), entry.alias("entry")))).alias("_h"))
    joined = distinct.join(per_q, "question_id", "left").select(
        "question_id", "question",
        F.coalesce(F.transform("_h", lambda h: h["id"]), F.array().cast("array<bigint>")).alias("hits"),
        F.coalesce(F.array_join(F.transform("_h", lambda h: h["entry"]), "\n\n"), F.lit("")).alias("context"),
    )
    answerable = F.col("question").isNotNull() & ~F.col("question").rlike(f"^{WS}*$")
    prompts = joined.where(answerable).select(
        F.col("question_id").alias("prompt_id"),
        F.format_string(ANSWER_PROMPT.replace("{context}", "%1$s").replace("{question}", "%2$s"),
                        "context", "question").alias("prompt"))
    answers = generate_text(prompts, generator, ANSWER_MAX_TOKENS, cache_dir, max_concurrency)
    return joined.join(answers.select(F.col("prompt_id").alias("question_id"), F.col("reply").alias("answer")),
                       "question_id", "left").select("question_id", "hits", "context", "answer")


def explain_root_causes(stats: DataFrame, generator: Generator, cache_dir: str | None = None) -> DataFrame:
    """Intent statistics rounded to 2 places, with one generated narrative for the table."""
    avgs = ["avg_initial_sentiment", "avg_final_sentiment", "avg_sentiment_improvement", "avg_resolution_time_sec"]
    rounded = stats.select("rank", "intent", "conversations", *[F.bround(c, 2).alias(c) for c in avgs])
    line = F.format_string("%s: %d conversations, initial %s, final %s, change %s, resolution %s s",
                           F.col("intent"), F.col("conversations"),
                           *[F.coalesce(F.col(c).cast("string"), F.lit("n/a")) for c in avgs])
    table = rounded.agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))), lambda x: x["line"]), "\n").alias("t"))
    prompt = table.select(F.lit(0).cast("long").alias("prompt_id"),
                          F.format_string(ROOT_CAUSE_PROMPT.replace("{table}", "%s"), "t").alias("prompt"))
    generated = generate_text(prompt, generator, DEFAULT_MAX_TOKENS, cache_dir, max_concurrency=1).first()
    narrative = generated["reply"] if generated is not None else None
    return rounded.select(F.col("rank").cast("int").alias("rank"), "intent", "conversations", *avgs,
                          F.lit(narrative).cast("string").alias("narrative"))
