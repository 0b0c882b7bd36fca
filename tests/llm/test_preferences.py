"""Preference pairs: shared prompt, completions and masks."""

from threadline.llm.preference_format import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string"


def test_common_turns_become_the_prompt(spark):
    # Chat turns made up for this test.
    shared = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", None)]
    chosen = spark.createDataFrame([*shared, shared[0], (1, 3, "assistant", "good"), (2, 0, "user", "a"), (3, 0, "user", "x"),
                                    (None, 0, "user", "y")], SCHEMA)
    rejected = spark.createDataFrame([*shared, (1, 3, "assistant", "bad"), (1, 4, "user", "why"), (2, 0, "user", "a"),
                                      (3, 0, "user", "z")], SCHEMA)
    found = {row.conv_id: row for row in format_preferences(chosen, rejected).collect()}
    one = found[1]
    assert one.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n"
    assert [one.chosen[start:end] for start, end in one.chosen_mask] == ["good<|end|>\n"]
    assert [one.rejected[start:end] for start, end in one.rejected_mask] == ["bad<|end|>\n"]
    assert (found[2].prompt_turns, found[2].chosen, found[2].chosen_mask) == (1, "", [])
    assert (found[3].prompt, found[3].prompt_turns) == ("", 0)
    assert format_preferences(chosen.where("false"), rejected).count() == 0
