"""Column expressions for reading and cleaning exported message fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the data path. Character classes are
written out explicitly because Java's default classes are ASCII-only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: tab to CR, the four information separators, NEL and every
# Unicode separator (Zs, Zl, Zp). Zero-width characters are not included.
WS_CHARS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
WS = f"[{WS_CHARS}]"
NON_WS = f"[^{WS_CHARS}]"

LINK_PATTERN = rf"https?://{NON_WS}+"
MENTION_PATTERN = r"@[\p{L}\p{N}_]+"

# Whole-cell values that exports use for a missing text.
MISSING_TEXT_TOKENS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "null", "NULL", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Lower-case substrings that mark a message as deleted.
DELETED_MARKERS = ["tweet is unavailable", "tweet you shared is no longer available"]

NATIVE_TIME = r"^[A-Za-z]{3} ([A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4})\z"
ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: str | Column) -> Column:
    """Drop links, then mentions; collapse white space runs; trim."""
    t = _col(text)
    t = F.regexp_replace(t, LINK_PATTERN, "")
    t = F.regexp_replace(t, MENTION_PATTERN, "")
    t = F.regexp_replace(t, f"{WS}+", " ")
    return F.trim(t)


def is_missing_text(text: str | Column) -> Column:
    """True for null text or a whole-cell missing-value token."""
    t = _col(text)
    return t.isNull() | t.isin(MISSING_TEXT_TOKENS)


def is_deleted_marker(text: str | Column) -> Column:
    low = F.lower(_col(text))
    cond = F.lit(False)
    for marker in DELETED_MARKERS:
        cond = cond | low.contains(marker)
    return F.coalesce(cond, F.lit(False))


def parse_created_at(value: str | Column) -> Column:
    """Native export time or plain ISO time to a UTC timestamp, else null."""
    v = _col(value)
    native = F.regexp_extract(v, NATIVE_TIME, 1)
    iso = F.concat(F.regexp_extract(v, ISO_TIME, 1), F.lit(" "),
                   F.regexp_extract(v, ISO_TIME, 2), F.lit("+0000"))
    return (
        F.when(v.rlike(NATIVE_TIME), F.try_to_timestamp(native, F.lit("MMM dd HH:mm:ss Z yyyy")))
        .when(v.rlike(ISO_TIME), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ssZ")))
    )


def normalize_inbound(value: str | Column) -> Column:
    """True exactly for 'true' or '1' in any case; never null."""
    return F.coalesce(F.lower(_col(value)).isin("true", "1"), F.lit(False))


def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def first_link_id(value: str | Column) -> Column:
    """First id of an exported link cell, exact to 64 bits, or null.

    Handles null, blank and 'nan' cells, comma-separated lists (only the
    first item counts) and float-style ids such as '12.0'. A first item that is
    written just as its number is, as most are, needs no pattern.
    """
    plain = F.substring_index(_col(value), ",", 1)
    number = plain.try_cast("bigint")
    whole = _strip_ws(_col(value))
    first = _strip_ws(F.substring_index(whole, ",", 1))
    integer = r"^[+-]?[0-9]+$"
    decimal = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$"
    int_part = F.regexp_extract(first, r"^([+-]?[0-9]*)", 1)
    int_part = F.when(int_part.isin("", "+", "-"), F.lit("0")).otherwise(int_part)
    parsed = (
        F.when(first.rlike(integer), first.try_cast("bigint"))
        .when(first.rlike(decimal), int_part.try_cast("bigint"))
    )
    return F.when(number.cast("string") == plain, number) \
        .when(whole.isNull() | (whole == "") | (F.lower(whole) == "nan"), F.lit(None).cast("bigint")) \
        .otherwise(parsed)
