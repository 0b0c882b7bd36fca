"""Exact results in corner cases: strict times, replies as written, retried generation, large rule tables."""

from pyspark.sql import functions as F

from threadline.functions.text import parse_created_at
from threadline.operators.enrichment import load_gazetteer
from threadline.operators.generation import generate_text, parse_summary_replies
from threadline.operators.rollups import agent_features, agent_leaderboard


def test_time_with_trailing_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2023-01-03 09:20:00\n",), ("2023-01-03 09:20:00",)], "t string")
    assert [row.p is None for row in rows.select(parse_created_at("t").alias("p")).collect()] == [True, False]


def test_replies_keep_numbers_members_and_survive_half_characters(spark):
    # Replies made up for this test.
    rows = [(1, '{"summary": "cut \\ud83d"}'), (2, '{"summary": 1e2, "root_cause": {"a": 1E400, "a": [0.10]}}'),
            (3, '{"summary": "\\ud83d\\ude00"}')]
    found = {row.reply_id: row for row in parse_summary_replies(
        spark.createDataFrame(rows, "reply_id long, reply string")).collect()}
    assert found[1].summary == "cut �"
    assert (found[2].summary, found[2].root_cause) == ("1e2", '{"a":1E400,"a":[0.10]}')
    assert found[3].summary == "\U0001f600"


def test_changed_prompt_is_generated_anew(spark, tmp_path):
    def echo(prompt, max_tokens):
        return prompt.upper()

    for text in ("first", "second"):
        prompts = spark.createDataFrame([(0, text)], "prompt_id long, prompt string")
        assert generate_text(prompts, echo, cache_dir=str(tmp_path / "replies")).first().reply == text.upper()


def test_gazetteer_of_any_size_loads(spark):
    phrases = spark.range(6_000).select(F.concat(F.lit("Name "), "id").alias("phrase"), F.lit("ORG").alias("label"))
    assert len(load_gazetteer(phrases)) == 6_000


def test_equal_groups_tie_in_the_leaderboard(spark):
    changes = {"b": [0.1, 0.2, 0.3], "a": [0.3, 0.2, 0.1], "c": [0.2, 0.3, 0.1]}
    rows = [(agent, "x", 1.0, 1.0, change, 0.5) for agent, values in changes.items() for change in values]
    cf = spark.createDataFrame(rows, "agent_id string, customer_id string, first_response_time_sec double, "
                                     "resolution_time_sec double, sentiment_improvement double, final_sentiment double")
    found = agent_leaderboard(agent_features(cf.coalesce(1))).orderBy("rank").collect()
    assert [row.agent_id for row in found] == ["a", "b", "c"]
    assert len({row.avg_sentiment_improvement for row in found}) == 1
