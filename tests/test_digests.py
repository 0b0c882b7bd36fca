"""Digests of all conversations of each intent, by value. The texts are made up."""

import os
import random
import uuid

import pytest

from threadline.operators.digests import DIGEST_LINES, TEXT_LINES, digest_intents
from threadline.session import ship_by_value

ship_by_value(__name__)


class _Counter:
    """Counts question marks, keeps each prompt as a file and fails on texts with 'boom'."""

    def __init__(self, folder, padding=""):
        self.folder, self.padding = folder, padding

    def __call__(self, prompt, max_tokens):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w", encoding="utf-8") as file:
            file.write(prompt)
        if "boom" in prompt:
            raise RuntimeError("no answer")
        lines = prompt.split("\n")
        told = sum(line.count("?") for line in lines if line.startswith("Text: "))
        return f"{told + sum(int(line[8:].split()[0]) for line in lines if line.startswith('Digest: '))}\n{self.padding}"


def test_every_text_reaches_its_digest_once(spark, tmp_path):
    pick = random.Random(1)
    rows = [(number, pick.choice(["Refund", "Other"]), "".join(pick.choices("ab ?", k=pick.choice([0, 5, 60, 900])))) for number in range(300)]
    rows += [(300, "Billing", "one? only"), (301, "Broken", "boom"), (302, "Broken", "fine?"), (303, "Billing", None)]
    cf = spark.createDataFrame(rows, "conversation_id long, intent string, full_text string")
    found = {row.intent: tuple(row)[1:] for row in digest_intents(cf, _Counter(str(tmp_path)), max_chars=700).collect()}
    marks = {intent: sum((text or "").count("?") for _, of, text in rows if of == intent) for intent in found}
    count = {intent: sum(of == intent for _, of, _ in rows) for intent in found}
    assert found.pop("Broken") == (2, None, "RuntimeError: no answer")
    assert found == {intent: (count[intent], f"{marks[intent]}\n", None) for intent in ("Refund", "Other", "Billing")}
    prompts = [file.read_text(encoding="utf-8") for file in tmp_path.iterdir()]
    assert max(map(len, prompts)) <= 700 and len(set(prompts)) == len(prompts)
    told = [line.removeprefix("Text: ") for prompt in prompts for line in prompt.split("\n") if line.startswith("Text: ")]
    assert sorted("".join(told)) == sorted("".join(text or "" for _, _, text in rows))
    first, later = (sum(prompt.startswith(task) for prompt in prompts) for _, task in (TEXT_LINES, DIGEST_LINES))
    assert first > later > 2 and first + later == len(prompts)


def test_replies_that_cannot_be_merged_are_an_error(spark, tmp_path):
    cf = spark.createDataFrame([(number, "Refund", "x" * 300) for number in range(4)], "conversation_id long, intent string, full_text string")
    row = digest_intents(cf, _Counter(str(tmp_path), "z" * 400), max_chars=700).first()
    assert (row.conversations, row.digest) == (4, None) and "too long" in row.error
    assert digest_intents(cf.limit(0), _Counter(str(tmp_path))).count() == 0
    with pytest.raises(ValueError):
        digest_intents(cf, _Counter(str(tmp_path)), max_chars=100)
