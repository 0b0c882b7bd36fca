"""One digest per issue category, generated from all of its conversations in rounds of prompts of limited size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.operators.generation import DEFAULT_MAX_TOKENS, Generator, generate_text
from threadline.session import scratch_path, ship_by_value, stage

ship_by_value(__name__)

MAX_CHARS = 20_000
TASK_CHARS = 64_000_000  # characters that one task packs into prompts

TEXT_LINES = ("Text: ", "Task: the lines below are support conversations about one kind of issue, long ones in pieces. Name the problems "
                        "that come up most and what settled them, in at most ten sentences.\n")
DIGEST_LINES = ("Digest: ", "Task: the lines below sum up parts of the conversations about one kind of issue. Merge them into one summary of "
                            "at most ten sentences, the most frequent problems first.\n")


def _packer(lead: str, task: str, max_chars: int) -> Callable:
    """Fills prompts with the lines of one intent after the other; a text too long for a prompt goes on in the next."""
    room = max_chars - len(task)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        intent, lines, size = None, [], 0
        for batch in batches:
            full = []
            for of, text in zip(batch["intent"], batch["text"]):
                text = " ".join((text or "").splitlines())
                width = room - len(lead) - 1
                for start in range(0, max(1, len(text)), width):
                    line = lead + text[start:start + width] + "\n"
                    if lines and (of != intent or size + len(line) > room):
                        full.append((intent, task + "".join(lines)))
                        lines, size = [], 0
                    intent, size = of, size + len(line)
                    lines.append(line)
            yield pd.DataFrame(full, columns=["intent", "prompt"])
        if lines:
            yield pd.DataFrame([(intent, task + "".join(lines))], columns=["intent", "prompt"])

    return pack


def _prompts(texts: DataFrame, lead: str, task: str, max_chars: int) -> DataFrame:
    """``(prompt_id, intent, prompt)`` holding every row of ``texts`` (id, intent, text)."""
    tasks = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // TASK_CHARS + 1
    placed = texts.repartition(tasks, "id").sortWithinPartitions("intent", "id").select("intent", "text")
    packed = placed.mapInPandas(_packer(lead, task, max_chars), "intent string, prompt string")
    return stage(packed.select(F.monotonically_increasing_id().alias("prompt_id"), "*"), scratch_path(texts.sparkSession, "digest-prompts"))


def digest_intents(cf: DataFrame, generator: Generator, max_chars: int = MAX_CHARS, max_tokens: int = DEFAULT_MAX_TOKENS) -> DataFrame:
    """``(intent, conversations, digest, error)``: what the generator makes of all conversations of each intent.

    The first round of prompts holds every full text, each further one the
    replies of the round before, until an intent has one reply left. After a
    failed call the intent has its message as ``error`` and no digest. So it has
    when a reply takes more than half a prompt, since two could not be merged.

    An intent's texts are packed by as many tasks as their length asks for, and
    each round has fewer prompts than the one before.
    """
    half = (max_chars - len(DIGEST_LINES[1])) // 2 - len(DIGEST_LINES[0]) - 1
    if half < 1 or max_chars <= len("".join(TEXT_LINES)) + 1:
        raise ValueError(f"max_chars must leave room behind the task, {max_chars} does not")
    texts = cf.select(F.col("conversation_id").alias("id"), "intent", F.col("full_text").alias("text"))
    kind, finished = TEXT_LINES, None
    while True:
        prompts = _prompts(texts, *kind, max_chars)
        replies = prompts.select("prompt_id", "intent").join(
            generate_text(prompts, generator, max_tokens).select("prompt_id", "reply", "error"), "prompt_id")
        state = replies.groupBy("intent").agg(
            F.count("*").alias("replies"), F.max("reply").alias("digest"), F.min("error").alias("error"), F.max(F.length("reply")).alias("longest"))
        too_long = F.when((F.col("replies") > 1) & (F.col("longest") > half), F.lit("a reply is too long to be merged with another"))
        state = stage(state.withColumn("error", F.coalesce("error", too_long)), scratch_path(cf.sparkSession, "digest-round"))
        ended = state.where("replies = 1 or error is not null").select("intent", F.when(F.col("error").isNull(), F.col("digest")).alias("digest"), "error")
        finished = ended if finished is None else finished.unionByName(ended)
        going_on = state.where("replies > 1 and error is null").select("intent")
        if going_on.isEmpty():
            return cf.groupBy("intent").agg(F.count("*").alias("conversations")).join(finished, "intent")
        texts = replies.join(going_on, "intent", "left_semi").select(F.col("prompt_id").alias("id"), "intent", F.col("reply").alias("text"))
        kind = DIGEST_LINES
