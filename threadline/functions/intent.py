"""Keyword rules that label a message with a support issue category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered intent rules: the first category with any keyword contained in the
# lower-cased text wins. Apostrophes are ASCII.
INTENT_RULES: list[tuple[str, list[str]]] = [
    ("Refund", ["refund", "money back", "reimburse"]),
    ("Delivery Delay", ["hasn't arrived", "not arrived", "delayed", "late delivery", "still waiting", "shipping"]),
    ("Payment Failure", ["payment failed", "charged twice", "deducted", "duplicate charge", "declined"]),
    ("Cancellation", ["cancel"]),
    ("Technical Issue", ["crash", "bug", "not working", "error", "broken"]),
    ("Subscription", ["subscription", "renew", "plan", "membership"]),
    ("Account Access", ["log in", "login", "can't access", "otp", "password", "locked out", "suspended"]),
]

OTHER_INTENT = "Other"

INTENT_LABELS = [name for name, _ in INTENT_RULES]


def keyword_intent(text: str | Column, rules: list[tuple[str, list[str]]] = INTENT_RULES) -> Column:
    """First matching rule's label as a CASE chain; 'Other' when none matches."""
    low = F.lower(F.col(text) if isinstance(text, str) else text)
    expr = None
    for label, keywords in rules:
        cond = F.lit(False)
        for kw in keywords:
            cond = cond | low.contains(kw)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_INTENT)) if expr is not None else F.lit(OTHER_INTENT)
