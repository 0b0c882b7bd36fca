"""Spelling variants against a comparison of all pairs; all words are made up."""

import random
from collections import Counter

import pytest

from threadline.llm import spelling_variants
from threadline.llm.spelling_variants import letter_runs, spelling_forms


def _one_apart(one, other):
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    return len(other) == len(one) + 1 and any(other[:place] + other[place + 1:] == one for place in range(len(other)))


def _expected(occurrences):
    counts = {word: n for word, n in Counter(occurrences).items() if word and len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if _one_apart(word, other)] for word in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return rows


def _occurrences():
    pick = random.Random(11)
    words = {"".join(pick.choices("abé", k=pick.randint(4, 8))) for _ in range(150)} | {"x" * 3000, "x" * 2999 + "y", "x" * 3001}
    # Chains of ever more common forms.
    chain = {"river": 3, "rivet": 6, "rivets": 12, "rivers": 25, "drivers": 60, "divers": 130}
    return [None, "", *[word for word in sorted(words) for _ in range(pick.choice([2, 3, 3, 4, 6, 9, 20]))],
            *[word for word, n in chain.items() for _ in range(n)]]


@pytest.mark.parametrize("block_words", [2048, 5])
def test_forms_match_a_comparison_of_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    occurrences = _occurrences()
    words = spark.createDataFrame([(word, "x") for word in occurrences], "word string, near string").repartition(3)
    found = spelling_forms(words).collect()
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in found} == _expected(occurrences)
    assert len(found) == len({row.word for row in found})


def test_runs_are_whole_and_lower_only_plain_letters(spark):
    texts = [(1, "Straße-ÉCLAIR x12345 abcd"), (2, None), (3, ""), (4, "Ωmega" + "Z" * 100_000)]
    docs = spark.createDataFrame([(*row, "w") for row in texts], "doc_id long, text string, word string")
    found = sorted(tuple(row) for row in letter_runs(docs).collect())
    assert found == [(1, "straße"), (1, "Éclair"), (4, "mega" + "z" * 100_000)]


def test_no_words_give_no_forms(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
