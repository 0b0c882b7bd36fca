"""Segments, topics, vectors, retrieval and summary parsing on small built tables."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadline.operators import generation, segments
from threadline.schemas import SEGMENT_FEATURES

CUSTOMER_SCHEMA = ("customer_id string, conversation_count bigint, avg_sentiment double, "
                   "avg_sentiment_improvement double, avg_conversation_length double, avg_response_time_sec double, "
                   "negative_conversations bigint, refund_requests bigint")


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def test_standardize_uses_population_deviation_and_zero_for_constants(spark):
    df = customers(spark, [("a", 1, 0.5, 0.0, 2.0, None, 0, 0), ("b", 3, 0.5, 0.0, 4.0, 10.0, 0, 0)])
    z = {r.customer_id: r for r in segments.standardize_features(df).collect()}
    assert z["a"].z_conversation_count == pytest.approx(-1.0)
    assert z["b"].z_avg_response_time_sec == pytest.approx(1.0)
    assert z["a"].z_avg_sentiment == 0.0


def test_single_customer_is_one_refund_segment(spark):
    df = customers(spark, [("solo", 1, -0.2, 0.1, 3.0, 60.0, 1, 1)])
    out, fit = segments.customer_segments(df, restarts=2)
    row = out.first()
    assert row.segment == 0 and row.segment_name == "Refund Seekers"


def test_planted_clusters_are_recovered(spark):
    rows = []
    centres = [(1, 0.8, 0.5, 2.0, 30.0, 0, 0), (20, -0.7, -0.4, 9.0, 900.0, 15, 0),
               (3, 0.1, 0.0, 4.0, 200.0, 1, 3), (8, -0.1, 0.2, 3.0, 5000.0, 2, 0)]
    for g, c in enumerate(centres):
        for i in range(25):
            jitter = (i % 5 - 2) * 0.01
            rows.append((f"g{g}-{i}", c[0], c[1] + jitter, c[2], c[3] + jitter, c[4], c[5], c[6]))
    df = customers(spark, rows)
    out, fit = segments.customer_segments(df, restarts=3)
    groups = {}
    for r in out.collect():
        groups.setdefault(r.customer_id.split("-")[0], set()).add(r.segment)
    assert all(len(s) == 1 for s in groups.values())
    assert len({next(iter(s)) for s in groups.values()}) == 4
    names = {r.customer_id.split("-")[0]: r.segment_name for r in out.collect()}
    assert names["g2"] == "Refund Seekers" and names["g1"] == "High Complaint Customers"


def test_more_starts_share_the_passes_over_the_customers(spark):
    rows = [(f"c{i}", i * 37 % 101, (i * 53 % 97) / 97, (i * 71 % 89) / 89, i * 29 % 83 / 2.0, i * 31 % 79 / 3.0, i * 43 % 73, i * 47 % 71)
            for i in range(600)]
    z = segments.standardize_features(customers(spark, rows)).persist()

    def jobs_of(restarts):
        first = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        inertia = segments.fit_segments(z, restarts=restarts).assignments.first().inertia
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - first, inertia

    (jobs_of_one, one), (jobs_of_nine, nine) = jobs_of(1), jobs_of(9)
    z.unpersist()
    assert nine <= one * (1 + 1e-9)
    # Picking a start takes a few jobs; moving it to its place takes none of its own.
    assert (jobs_of_nine - jobs_of_one) / 8 < 15


def test_starts_are_picked_in_shared_passes(spark):
    # Four different customers, many times over: any start that picks all four stands at its goal.
    kinds = [(1, 0.5, 0.0, 2.0, 30.0, 0, 0), (9, -0.5, 0.1, 5.0, 90.0, 7, 0), (3, 0.1, 0.4, 4.0, 60.0, 1, 3), (5, 0.2, 0.2, 9.0, 10.0, 2, 1)]
    z = segments.standardize_features(customers(spark, [(f"c{i}", *kinds[i % 4]) for i in range(80)])).persist()

    def jobs_of(restarts):
        first = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        rows = segments.fit_segments(z, restarts=restarts).assignments.collect()
        assert len({r.segment for r in rows}) == 4 and rows[0].inertia == pytest.approx(0.0, abs=1e-9)
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - first

    assert jobs_of(1) == jobs_of(9)
    z.unpersist()


def test_name_segments_rules_with_medians(spark):
    profiles = spark.createDataFrame(
        [(0, 1, 1.0, 0.5, 0.0, 2.0, 1.0, 0.0, 0.0), (1, 1, 1.0, -0.5, 0.0, 2.0, 1.0, 5.0, 0.0),
         (2, 1, 1.0, 0.1, 0.0, 2.0, 1.0, 0.0, 2.0), (3, 1, 1.0, -0.1, 0.0, 2.0, None, 0.0, 0.0)],
        "segment int, customers bigint, " + ", ".join(f"{c} double" for c in SEGMENT_FEATURES))
    names = {r.segment: r.segment_name for r in segments.name_segments(profiles).collect()}
    assert names == {0: "Loyal Customers", 1: "High Complaint Customers", 2: "Refund Seekers",
                     3: "New / Occasional Customers"}


def conversations(spark):
    # Made-up support texts for the test.
    texts = ([f"my parcel is late again order {i}" for i in range(12)]
             + [f"password reset code never arrives login {i}" for i in range(12)]
             + ["refund please", "random words here", "refund please"])
    return spark.createDataFrame([(i + 1, "Other", t) for i, t in enumerate(texts)],
                                 "conversation_id long, intent string, full_text string")


def vowel_counts(texts):
    return np.array([[text.lower().count(vowel) for vowel in "aeiou"] for text in texts], dtype=float).reshape(len(texts), 5)


REPLIES = [
    (1, '{"summary": "s", "customer_problem": "p", "root_cause": null, "suggested_resolution": 3, '
        '"recommended_follow_up": {"text": "x"}}'),
    (2, '```json\n{"summary": "fenced"}\n```'),
    (3, '{"summary": "a"} trailing prose'),
    (4, "{'summary': 'single'}"),
    (5, '  {"summary": "first", "summary": "last", "extra": 1}  '),
    (6, '["array"]'),
    (7, ""),
    (8, None),
    (9, '{"summary": NaN}'),
]


def test_parse_summary_replies(spark):
    df = spark.createDataFrame(REPLIES, "reply_id long, reply string")
    got = {r.reply_id: tuple(r)[1:] for r in generation.parse_summary_replies(df).collect()}
    assert got[1] == ("s", "p", None, "3", '{"text":"x"}')
    assert got[2] == (REPLIES[1][1], None, None, None, None)
    assert got[3][0] == REPLIES[2][1] and got[4][0] == REPLIES[3][1]
    assert got[5] == ("last", None, None, None, None)
    assert got[6][0] == '["array"]' and got[7] == ("", None, None, None, None)
    assert got[8] == (None,) * 5 and got[9][0] == '{"summary": NaN}'


def counting_generator(log_dir):
    def generate(prompt, max_tokens):
        with open(os.path.join(log_dir, "calls.log"), "a", encoding="utf-8") as fh:
            fh.write(json.dumps(prompt) + "\n")
        if "fail" in prompt:
            raise RuntimeError("generator unavailable")
        return prompt.upper()[:max_tokens]
    return generate


def test_generate_text_calls_once_per_prompt(spark, tmp_path):
    prompts = spark.createDataFrame([(1, "hello"), (2, "please fail"), (3, "bye")], "prompt_id long, prompt string")
    cache = str(tmp_path / "cache")
    gen = counting_generator(str(tmp_path))
    first = {r.prompt_id: (r.reply, r.error) for r in generation.generate_text(prompts, gen, 50, cache).collect()}
    again = {r.prompt_id: (r.reply, r.error) for r in generation.generate_text(prompts, gen, 50, cache).collect()}
    assert first == again
    assert first[1] == ("HELLO", None) and first[2][0] is None and "unavailable" in first[2][1]
    with open(tmp_path / "calls.log", encoding="utf-8") as fh:
        calls = sorted(json.loads(line) for line in fh)
    assert calls == ["bye", "hello", "please fail", "please fail"]  # only the failed prompt is tried again


def test_a_lost_task_goes_on_behind_its_last_reply(spark, tmp_path):
    # Made-up prompts. The first attempt loses its worker at the fourth call.
    prompts = spark.range(12).select(F.col("id").alias("prompt_id"), F.concat(F.lit("prompt "), F.col("id") % 10).alias("prompt"))
    log = str(tmp_path / "calls.log")

    def dying_once(prompt, max_tokens):
        with open(log, "a+", encoding="utf-8") as calls:
            calls.seek(0)
            if len(calls.readlines()) == 3 and not os.path.exists(log + ".died"):
                open(log + ".died", "w").close()
                os._exit(1)
            calls.write(prompt + "\n")
        return prompt.upper()

    unfinished = tmp_path / "cache"
    unfinished.mkdir()
    (unfinished / "earlier-0-0.json").write_text('{"reply": "cut off", "error": null, "run": "earl')
    found = {r.prompt_id: r.reply for r in generation.generate_text(prompts, dying_once, 50, str(unfinished), max_concurrency=1).collect()}
    assert found == {i: f"PROMPT {i % 10}" for i in range(12)}
    with open(log, encoding="utf-8") as calls:
        assert sorted(calls.read().splitlines()) == [f"prompt {i}" for i in range(10)]
    assert len(os.listdir(unfinished)) == 3  # one file for each attempt, none for each prompt


def test_transcripts_and_summaries(spark):
    turns = spark.createDataFrame([(7, 0, 70, "customer", "Hi there"), (7, 1, 71, "agent", "Hello")],
                                  "conversation_id long, turn_index int, tweet_id long, speaker string, text string")
    assert generation.format_transcripts(turns).first().transcript == "Customer: Hi there\nAgent: Hello"
    replies = spark.createDataFrame([(1, 70, '{"summary": "ok"}'), (1, 70, '{"summary": "ok"}'), (2, 99, "x")],
                                    "reply_id long, opener_tweet_id long, reply string")
    got = {r.reply_id: r for r in generation.summarize_conversations(replies, turns).collect()}
    assert got[1].conversation_id == 7 and got[1].summary == "ok"
    assert got[2].conversation_id is None and got[2].transcript is None and got[2].summary == "x"


def test_summaries_are_generated_from_whole_transcripts(spark, tmp_path):
    # Made-up conversations; the generator fails on one of them.
    turns = spark.createDataFrame(
        [(1, 0, "customer", "Where is it? \U0001f600"), (1, 1, "agent", "On its way"), (2, 0, "customer", "please fail"),
         (2, 1, "customer", "hello?"), (3, 0, "customer", "no"), (3, 1, "customer", "answer")],
        "conversation_id long, turn_index int, speaker string, text string")

    def last_agent_line(prompt, max_tokens):
        if "please fail" in prompt:
            raise RuntimeError("generator unavailable")
        told = [line for line in prompt.split("\n") if line.startswith("Agent: ")]
        return json.dumps({"summary": told[-1], "root_cause": max_tokens}) if told else "nobody replied"

    got = {r.conversation_id: r for r in generation.generate_summaries(turns, last_agent_line, str(tmp_path / "cache")).collect()}
    assert got[1].transcript == "Customer: Where is it? \U0001f600\nAgent: On its way"
    assert (got[1].summary, got[1].root_cause, got[1].error) == ("Agent: On its way", "500", None)
    assert got[2].summary is None and "unavailable" in got[2].error
    assert got[3].summary == "nobody replied" and got[3].error is None


def test_answers_see_their_question_and_hits_in_place(spark, tmp_path):
    questions = spark.createDataFrame([(1, "Where is it?"), (2, None), (3, "Why?")], "question_id long, question string")
    hits = spark.createDataFrame([(1, 2, 8, "Other", "second"), (1, 1, 9, "Refund", "first")],
                                 "question_id long, rank int, conversation_id long, intent string, full_text string")
    got = {r.question_id: r for r in generation.answer_questions(
        questions, hits, lambda prompt, max_tokens: prompt, str(tmp_path / "cache")).collect()}
    assert got[1].hits == [9, 8] and got[1].context == "[#9] (Refund): first\n\n[#8] (Other): second"
    assert got[1].answer.startswith(got[1].context) and 'reply to "Where is it?"' in got[1].answer
    assert got[2].answer is None and got[3].hits == [] and 'reply to "Why?"' in got[3].answer
