"""Entity spans as regular-expression column expressions.

Names come from a gazetteer compiled into one pattern shaped like a prefix
tree: phrases that begin alike share a branch, so a text is read at most one
phrase deep from each word on, however many phrases there are. A branch tries
to go on before it ends, so that at each position the longest phrase wins and
the scan keeps the leftmost span. Money amounts, dates and order codes are
fixed patterns. Lists keep distinct strings in order of first appearance.
"""

from __future__ import annotations

import os
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadline.functions.literals import LookupTable

ALNUM = r"[\p{L}\p{N}]"
NOT_AFTER_ALNUM = rf"(?<!{ALNUM})"
NOT_BEFORE_ALNUM = rf"(?!{ALNUM})"

# Gazetteer labels and the entity list each one fills; other labels are ignored.
LABEL_TARGETS = {
    "GPE": "location",
    "LOC": "location",
    "ORG": "company",
    "PRODUCT": "product",
}

MONEY_PATTERN = (
    NOT_AFTER_ALNUM
    + r"(?:[$€£]\p{Nd}+(?:[.,]\p{Nd}+)*|\p{Nd}+ (?:dollars|euros|pounds))"
    + NOT_BEFORE_ALNUM
)

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
RELATIVE_DAYS = ["yesterday", "today", "tomorrow"]

DATE_PATTERN = (
    NOT_AFTER_ALNUM
    + "(?:"
    + r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}"
    + "|(?:" + "|".join(WEEKDAYS) + ")"
    + "|(?:" + "|".join(MONTHS + MONTH_ABBREVIATIONS) + r") \p{Nd}{1,2}(?:st|nd|rd|th)?"
    + "|" + "|".join(RELATIVE_DAYS)
    + r"|\p{Nd}+ days ago"
    + ")"
    + NOT_BEFORE_ALNUM
)

# '#', an optional white-space character and four or more digits; or an
# upper-case code, a hyphen and four or more digits between word boundaries.
ORDER_NUMBER_PATTERN = r"(?U)#\s?\d{4,}|\b[A-Z]{2,}-\d{4,}\b"

# Product names added when the text contains them and tagging missed them.
KNOWN_PRODUCTS = ["iphone", "macbook", "ipad", "samsung tv", "airpods", "apple watch"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_escape(phrase: str) -> str:
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in phrase)


def _branches(phrases: list[str]) -> str:
    """A pattern for sorted, distinct, non-empty phrases: one branch for each first character."""
    branches = []
    for _, group in groupby(phrases, key=lambda phrase: phrase[0]):
        alike = list(group)
        shared = os.path.commonprefix([alike[0], alike[-1]])
        rest = [phrase[len(shared):] for phrase in alike if len(phrase) > len(shared)]
        ends = "?" if len(rest) < len(alike) else ""
        branches.append(_regex_escape(shared) + (_branches(rest) + ends if rest else ""))
    return "(?:" + "|".join(branches) + ")"


def gazetteer_pattern(phrases: list[str]) -> str | None:
    """A prefix tree of every phrase, with alphanumeric guards; None without phrases."""
    unique = sorted(set(phrase for phrase in phrases if phrase))
    return NOT_AFTER_ALNUM + _branches(unique) + NOT_BEFORE_ALNUM if unique else None


def distinct_matches(text: str | Column, pattern: str) -> Column:
    t = F.coalesce(_col(text), F.lit(""))
    return F.array_distinct(F.regexp_extract_all(t, F.lit(pattern), 0))


def money(text: str | Column) -> Column:
    return distinct_matches(text, MONEY_PATTERN)


def dates(text: str | Column) -> Column:
    return distinct_matches(text, DATE_PATTERN)


def order_numbers(text: str | Column) -> Column:
    return distinct_matches(text, ORDER_NUMBER_PATTERN)


def gazetteer_spans(text: str | Column, gazetteer: list[tuple[str, str]]) -> Column:
    """Distinct gazetteer spans of a text, leftmost-longest, in order of first appearance."""
    pattern = gazetteer_pattern([p for p, _ in gazetteer])
    if pattern is None:
        return F.array().cast("array<string>")
    return distinct_matches(text, pattern)


def name_spans(text: str | Column, gazetteer: list[tuple[str, str]],
               spans: Column | None = None) -> dict[str, Column]:
    """Location, company and product lists from gazetteer ``(phrase, label)`` pairs.

    ``spans`` may pass in a column already holding ``gazetteer_spans`` of the
    text, so that the scan runs once for all three lists.
    """
    lists = list(dict.fromkeys(LABEL_TARGETS.values()))
    # Each phrase maps to the lists that its labels name, one bit for each.
    members: dict[str, int] = {}
    for phrase, label in gazetteer:
        if phrase and label in LABEL_TARGETS:
            members[phrase] = members.get(phrase, 0) | 1 << lists.index(LABEL_TARGETS[label])
    if not members:
        return {target: F.array().cast("array<string>") for target in lists}
    table = LookupTable(members, "int")
    spans = gazetteer_spans(text, gazetteer) if spans is None else spans
    return {target: F.filter(spans, lambda span: table.lookup(span).bitwiseAND(F.lit(1 << bit)) > 0)
            for bit, target in enumerate(lists)}


def _equals_ignoring_case(name: str):
    return lambda x: F.lower(x) == F.lit(name)


def with_known_products(products: Column, text: str | Column) -> Column:
    """Append known product names contained in the text and missing from the list."""
    low = F.lower(F.coalesce(_col(text), F.lit("")))
    # One candidate per known name, outside any lambda, so the text is lower-cased once.
    candidates = F.array(*[
        F.when(low.contains(p) & ~F.exists(products, _equals_ignoring_case(p)), F.lit(p))
        for p in KNOWN_PRODUCTS
    ])
    return F.concat(products, F.filter(candidates, lambda c: c.isNotNull()))
