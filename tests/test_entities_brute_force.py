"""Entity lists of every cleaned message against a plain-Python scan of the same rules."""

import os
import re

import pytest

from threadline.functions.entities import KNOWN_PRODUCTS
from threadline.operators import cleaning, enrichment
from threadline.sources.tables import read_input

TARGETS = {"GPE": "location", "LOC": "location", "ORG": "company", "PRODUCT": "product"}


def alnum(ch):
    return ch.isalpha() or ch.isnumeric()


def free(text, start, end):
    return (start == 0 or not alnum(text[start - 1])) and (end == len(text) or not alnum(text[end]))


def distinct(items):
    return list(dict.fromkeys(items))


def name_spans(text, pairs):
    phrases = sorted({p for p, _ in pairs}, key=len, reverse=True)
    labels = {}
    for p, label in pairs:
        labels.setdefault(p, set()).add(label)
    out = {"location": [], "company": [], "product": []}
    i = 0
    while i < len(text):
        hit = next((p for p in phrases if text.startswith(p, i) and free(text, i, i + len(p))), None)
        if hit is None:
            i += 1
            continue
        for label in labels[hit]:
            if label in TARGETS:
                out[TARGETS[label]].append(hit)
        i += len(hit)
    return {k: distinct(v) for k, v in out.items()}


GUARD_BEFORE, GUARD_AFTER = r"(?<![^\W_])", r"(?![^\W_])"
MONTHS = ("January|February|March|April|May|June|July|August|September|October|November|December|"
          "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec")
MONEY = re.compile(GUARD_BEFORE + r"(?:[$€£]\d+(?:[.,]\d+)*|\d+ (?:dollars|euros|pounds))" + GUARD_AFTER)
DATES = re.compile(GUARD_BEFORE + r"(?:\d{4}-\d{2}-\d{2}|(?:Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|"
                   rf"Sunday)|(?:{MONTHS}) \d{{1,2}}(?:st|nd|rd|th)?|yesterday|today|tomorrow|\d+ days ago)"
                   + GUARD_AFTER)


def money(text):
    return distinct(MONEY.findall(text))


def dates(text):
    return distinct(DATES.findall(text))


def order_numbers(text):
    return distinct(re.findall(r"#\s?\d{4,}|\b[A-Z]{2,}-\d{4,}\b", text))


def known(products, text):
    low = text.lower()
    out = list(products)
    for p in KNOWN_PRODUCTS:
        if p in low and not any(x.lower() == p for x in out):
            out.append(p)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entities_match_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    clean = cleaning.clean_messages(read_input(spark, root, "tweets"))
    gazetteer = read_input(spark, root, "entity_gazetteer")
    pairs = enrichment.load_gazetteer(gazetteer)
    tagged = enrichment.tag_entities(clean, gazetteer).join(enrichment.known_products(clean, gazetteer), "tweet_id") \
        .join(enrichment.order_numbers(clean), "tweet_id").join(clean.select("tweet_id", "clean_text"), "tweet_id")
    rows = tagged.collect()
    bad = []
    for r in rows:
        text = r.clean_text
        names = name_spans(text, pairs)
        want = (names["location"], names["company"], names["product"], money(text), dates(text),
                known(names["product"], text), order_numbers(text))
        got = (r.location, r.company, r.product, r.money, r.date, r.products, r.order_numbers)
        if tuple(list(x) for x in got) != tuple(want):
            bad.append((text, got, want))
    assert not bad, bad[:3]


def test_conversation_entity_lists_match_brute_force(spark, small_dir):
    from threadline.plans import jobs

    pairs = enrichment.load_gazetteer(read_input(spark, small_dir, "entity_gazetteer"))
    bad = []
    for r in jobs.conversation_features(spark, small_dir).select(
            "full_text", "products", "locations", "order_numbers").collect():
        names = name_spans(r.full_text, pairs)
        want = (known(names["product"], r.full_text), names["location"], order_numbers(r.full_text))
        if (list(r.products), list(r.locations), list(r.order_numbers)) != want:
            bad.append((r.full_text[:80], r.products, want))
    assert not bad, bad[:3]
