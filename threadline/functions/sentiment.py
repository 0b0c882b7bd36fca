"""Lexicon-based sentiment score as a single row-wise Spark expression.

The score follows the rule-based method of Hutto and Gilbert (ICWSM 2014):
word valences from a lexicon, a boost for words in capitals, flipping after
a nearby negation, a contrastive 'but' and emphasis from exclamation marks,
normalized into [-1, 1].

Everything happens inside one row, so scoring needs no shuffle and no Python
worker. One ``transform`` looks every token up once; one ``aggregate`` walks
only those that the lexicon holds, with a struct accumulator (sums before, at
and after the first 'but'), and looks back at most three tokens for a
negation. Most words have no valence and cost one lookup. Higher-order
functions are interpreted without common-subexpression elimination, so each
lambda only reads fields of its own element and accumulator. Valences are
summed as decimals, so the result never depends on evaluation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadline.functions.literals import LookupTable

# Constants of the scoring rules.
CAPS_BOOST = 0.733          # shift away from zero for an all-capitals word
NEGATION_FACTOR = -0.74     # multiplier after a negation word
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_BOOST = 0.292   # per '!' in the text
MAX_EXCLAMATIONS = 4
NORMALIZATION_ALPHA = 15
NEGATION_WORDS = ["not", "no", "never", "cannot"]

TOKEN_PATTERN = r"[\p{L}\p{Nd}']+"
# At least two letters, every letter upper case. No group repeats, so that a token of any length is read in one pass.
ALL_CAPS_TOKEN = r"^(?=[\p{Nd}']*+\p{Lu}[\p{Nd}']*+\p{Lu})[\p{Lu}\p{Nd}']++$"

_DEC = "decimal(38,9)"


def _dec(x) -> Column:
    return F.lit(str(x)).cast(_DEC)


def _is_negation(word: Column) -> Column:
    return F.coalesce(word.isin(NEGATION_WORDS) | word.endswith("n't"), F.lit(False))


def sentiment_score(text: str | Column, lexicon: LookupTable) -> Column:
    """Compound score of ``text`` given a lexicon table."""
    t = F.col(text) if isinstance(text, str) else text
    tokens = F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    read = F.transform(tokens, lambda token: F.struct(token.alias("written"), F.lower(token).alias("low")))
    bangs = F.least(F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit(""))), F.lit(MAX_EXCLAMATIONS))
    zero = _dec(0)

    def score(words: Column) -> Column:
        init = F.struct(
            zero.alias("before"), zero.alias("at"), zero.alias("after"), F.lit(False).alias("matched"),
            F.array_position(words["low"], "but").alias("but"),  # place of the first one from 1, or 0
            F.coalesce(t.rlike(r"\p{Ll}"), F.lit(False)).alias("has_lower"),
            F.coalesce(bangs, F.lit(0)).alias("bangs"),
        )

        def step(acc: Column, x: Column) -> Column:
            v0, place = x["v"], x["place"]
            caps = F.get(words, place)["written"].rlike(ALL_CAPS_TOKEN)
            v1 = F.when(acc["has_lower"] & caps, v0 + F.signum(v0).cast(_DEC) * _dec(CAPS_BOOST)).otherwise(v0)
            near = [_is_negation(F.get(words, place - back)["low"]) for back in (1, 2, 3)]
            v = F.coalesce(F.when(near[0] | near[1] | near[2], v1 * _dec(NEGATION_FACTOR)).otherwise(v1), zero).cast(_DEC)
            # One evaluation of the valence, added to one of the three sums.
            part = F.when((acc["but"] == 0) | (place + 1 < acc["but"]), 0).when(place + 1 == acc["but"], 1).otherwise(2)
            sums = [F.when(part == number, (acc[name] + v).cast(_DEC)).otherwise(acc[name]).alias(name)
                    for number, name in enumerate(("before", "at", "after"))]
            return F.struct(*sums, F.lit(True).alias("matched"), acc["but"].alias("but"), acc["has_lower"].alias("has_lower"),
                            acc["bangs"].alias("bangs"))

        valued = F.transform(words, lambda word, place: F.struct(place.alias("place"), lexicon.lookup(word["low"]).cast(_DEC).alias("v")))
        return F.aggregate(F.filter(valued, lambda x: x["v"].isNotNull()), init, step, finish)

    def finish(acc: Column) -> Column:
        total = F.when(
            acc["but"] > 0,
            acc["before"] * _dec(BUT_BEFORE) + acc["at"] + acc["after"] * _dec(BUT_AFTER),
        ).otherwise(acc["before"]).cast("double")
        s = F.when(total != 0, total + F.signum(total) * F.lit(EXCLAMATION_BOOST) * acc["bangs"]) \
            .otherwise(total)
        score = F.round(s / F.sqrt(s * s + F.lit(float(NORMALIZATION_ALPHA))), 4)
        return F.when(acc["matched"], score).otherwise(F.lit(0.0))

    # An array of one item gives the words a name, so that they are read once.
    return F.transform(F.array(read), score)[0]


def lexicon_literal(entries: dict[str, float]) -> LookupTable:
    """The literal hash table of a bounded lexicon."""
    return LookupTable({term: float(valence) for term, valence in entries.items()}, "double")
