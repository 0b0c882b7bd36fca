"""Row-level rules: cleaning, parsing, intent, entities and sentiment."""

import datetime
import math
import random
import time

import pytest
import regex
from pyspark.sql import functions as F

from threadline.functions import entities as ent
from threadline.functions import text as tx
from threadline.functions.intent import keyword_intent
from threadline.functions.literals import LookupTable
from threadline.functions.sentiment import lexicon_literal, sentiment_score


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clean_text_links_mentions_and_white_space(spark):
    # Made-up message texts for the test, including an invented e-mail address.
    values = [
        "@josé mail a@b.com https://x.y/z",
        "tabs\tand\nnew lines here",
        "zero​width stays",
        "@only https://link.only/x",
        "lone @ stays",
        None,
    ]
    assert one_col(spark, values, tx.clean_text) == [
        "mail a.com", "tabs and new lines here", "zero​width stays", "", "lone @ stays", None]


def test_parse_created_at_forms(spark):
    values = ["Tue Oct 31 22:10:47 +0200 2017", "2023-01-03T09:12:40Z", "2023-01-03 09:12:40",
              "31/02/2023 25:00", "0000-00-00 00:00:00", "Tue Feb 30 10:00:00 +0000 2023", "yesterday", None,
              "Mon Jan 09 14:54:36 -0500 2023"]
    got = one_col(spark, values, tx.parse_created_at)
    utc = datetime.timezone.utc

    def norm(v):
        return None if v is None else (v if v.tzinfo is None else v.astimezone(utc).replace(tzinfo=None))

    assert [norm(v) for v in got] == [
        datetime.datetime(2017, 10, 31, 20, 10, 47), datetime.datetime(2023, 1, 3, 9, 12, 40),
        datetime.datetime(2023, 1, 3, 9, 12, 40), None, None, None, None, None,
        datetime.datetime(2023, 1, 9, 19, 54, 36)]


def test_normalize_inbound(spark):
    values = ["TRUE", "1", "yes", None, " true", "True", "false", "0"]
    assert one_col(spark, values, tx.normalize_inbound) == [True, True, False, False, False, True, False, False]


def test_first_link_id(spark):
    values = ["7, 8", "12.0", "NaN", ",5", "1234567890123456789", " ", "abc", "99999999999999999999",
              None, "nan", "100000000058,500000192153", " 42 "]
    assert one_col(spark, values, tx.first_link_id) == [
        7, 12, None, None, 1234567890123456789, None, None, None, None, None, 100000000058, 42]


def test_missing_and_deleted_text(spark):
    values = ["NA", "n/a", "None", "This Tweet is unavailable.", "THE TWEET YOU SHARED IS NO LONGER AVAILABLE",
              "ok", "", " NA"]
    missing = one_col(spark, values, tx.is_missing_text)
    deleted = one_col(spark, values, tx.is_deleted_marker)
    assert missing == [True, True, True, False, False, False, True, False]
    assert deleted == [False, False, False, True, True, False, False, False]


def test_keyword_intent_rule_order(spark):
    # Made-up customer texts for the test.
    values = ["Awful service, cancel it and refund me", "I need an explanation", "It hasn’t arrived",
              "It hasn't arrived", "my LOGIN fails", "Hello there", None]
    assert one_col(spark, values, keyword_intent) == [
        "Refund", "Subscription", "Other", "Delivery Delay", "Account Access", "Other", "Other"]


def test_order_numbers(spark):
    values = ["#1234 # 5678 #123 ZX-90001 zx-1234 #1234", "none here", None]
    assert one_col(spark, values, ent.order_numbers) == [["#1234", "# 5678", "ZX-90001"], [], []]


def test_money_and_dates(spark):
    values = ["paid $1,299.99 and 45 dollars, US$5 no", "€1.200,00 then £7.50.",
              "on 2023-01-05, Friday, March 3rd and Jan 12 yesterday, 3 days ago; Mayday May 5x"]
    assert one_col(spark, values, ent.money) == [["$1,299.99", "45 dollars"], ["€1.200,00", "£7.50"], []]
    assert one_col(spark, values, ent.dates)[2] == [
        "2023-01-05", "Friday", "March 3rd", "Jan 12", "yesterday", "3 days ago"]


GAZETTEER = [("Harborline", "ORG"), ("Harborline Plaza", "FAC"), ("Halvard", "PERSON"), ("Halvard", "GPE"),
             ("Voltaro", "ORG"), ("Voltaro", "PRODUCT"), ("Voltaro Neo 5", "PRODUCT"), ("Calder Bay", "GPE"),
             ("Lake Osra", "LOC"), ("iPhone", "PRODUCT"), ("MacBook Air", "PRODUCT")]


def test_gazetteer_spans_leftmost_longest(spark):
    text = "Harborline Plaza near Harborline; Voltaro Neo 5 in Halvard, Voltaro5, Lake Osra, calder bay, Calder Bay"
    df = spark.createDataFrame([(text,)], "t string")
    cols = ent.name_spans(F.col("t"), GAZETTEER)
    row = df.select(*[c.alias(k) for k, c in cols.items()]).first()
    assert row["location"] == ["Halvard", "Lake Osra", "Calder Bay"]
    assert row["company"] == ["Harborline"]
    assert row["product"] == ["Voltaro Neo 5"]


def test_prefix_tree_finds_what_a_longest_first_alternation_finds():
    # Made-up phrases over few letters, so that many begin alike or contain each other.
    pick = random.Random(6)
    phrases = ["".join(pick.choices("ab .+", k=pick.randint(1, 6))) for _ in range(200)]
    text = "".join(pick.choices("ab .+", k=5000))
    plain = "|".join(regex.escape(phrase) for phrase in sorted(set(phrases), key=len, reverse=True))
    guards = ent.NOT_AFTER_ALNUM + "(?:%s)" + ent.NOT_BEFORE_ALNUM
    assert regex.findall(ent.gazetteer_pattern(phrases), text) == regex.findall(guards % plain, text)
    assert ent.gazetteer_pattern(["", ""]) is None


def test_tagging_takes_no_longer_with_many_phrases(spark):
    # Made-up names; a second list is five hundred times as long.
    few = [(f"Brand{number} Lamp", "PRODUCT") for number in range(40)]
    many = few + [(f"Brand{number} Chair", "ORG") for number in range(20_000)]
    texts = spark.range(20_000).select(F.concat(F.lit("my Brand"), F.col("id") % 60, F.lit(" Lamp and Brand7 Chair "), F.lit("is late " * 20)).alias("t"))
    seconds = []
    for pairs in (few, many, few, many):
        columns = [column.alias(name) for name, column in ent.name_spans("t", pairs).items()]
        started = time.perf_counter()
        found = texts.select(*columns).agg(F.sum(F.size("product")), F.sum(F.size("company"))).first()
        seconds.append(time.perf_counter() - started)
        assert tuple(found) == (sum(number % 60 < 40 for number in range(20_000)), 20_000 if pairs is many else 0)
    assert seconds[3] < 5 * seconds[2] + 2


def test_known_products_append(spark):
    df = spark.createDataFrame([("AirPods and iPad", []), ("MacBook Air deal", ["MacBook Air"]),
                                ("my iPhone", ["iPhone"])], "t string, p array<string>")
    got = [r[0] for r in df.select(ent.with_known_products(F.col("p"), F.col("t"))).collect()]
    assert got == [["ipad", "airpods"], ["MacBook Air", "macbook"], ["iPhone"]]


LEXICON = {"good": 1.9, "bad": -2.5, "great": 3.1, "helpful": 2.2, "don't": -0.8, "hate": -2.7, "slow": -1.5}


def rule_loop_score(text, lexicon):
    """The scoring rules written as a plain loop over tokens."""
    tokens = regex.findall(r"[\p{L}\p{Nd}']+", text or "")
    low = [t.lower() for t in tokens]
    has_lower = any(ch.islower() for ch in text or "")
    but = low.index("but") if "but" in low else None
    s, hit = 0.0, False
    for i, tok in enumerate(tokens):
        v = lexicon.get(low[i])
        if v is None:
            continue
        hit = True
        letters = [c for c in tok if c.isalpha()]
        if has_lower and len(letters) >= 2 and all(c.isupper() for c in letters):
            v += 0.733 if v > 0 else -0.733
        if any(w in ("not", "no", "never", "cannot") or w.endswith("n't") for w in low[max(0, i - 3):i]):
            v *= -0.74
        if but is not None:
            v *= 0.5 if i < but else (1.5 if i > but else 1.0)
        s += v
    if not hit:
        return 0.0
    if s != 0:
        s += math.copysign(0.292 * min((text or "").count("!"), 4), s)
    x = s / math.sqrt(s * s + 15)
    return math.copysign(math.floor(abs(x) * 10_000 + 0.5) / 10_000, x)


@pytest.mark.parametrize("text", [
    "good", "This is VERY bad", "not good at all", "GOOD service but slow!!", "I don't hate it",
    "great!!!!!!", "Nothing matches here", "", "helpful but bad but great", "ALL CAPS GOOD", "never ever good",
])
def test_sentiment_matches_rules(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(sentiment_score(F.col("t"), lexicon_literal(LEXICON))).first()[0]
    assert got == pytest.approx(rule_loop_score(text, LEXICON), abs=1e-4)


def test_one_long_word_in_capitals_is_scored(spark):
    texts = ["good " + "A" * 100_000, "good " + "1'" * 50_000, "g GOOD" + "'1" * 50_000 + "D", "x 1'G1'OOD", "x G1'"]
    df = spark.createDataFrame([(text,) for text in texts], "t string")
    got = [row[0] for row in df.select(sentiment_score(F.col("t"), lexicon_literal({**LEXICON, "1'g1'ood": 1.9, "g1'": 1.9}))).collect()]
    plain, loud = rule_loop_score("good", LEXICON), rule_loop_score("GOOD x", LEXICON)
    assert got == pytest.approx([plain, plain, 0.0, loud, plain], abs=1e-4)


def test_lexicon_table_finds_every_term(spark):
    # Made-up terms for the test, with non-ASCII and apostrophes.
    entries = {f"w{i}": float(i % 7) - 3 for i in range(300)}
    entries.update({"naïve": 1.5, "don't": -0.8, "日本": 2.0})
    table = lexicon_literal(entries)
    df = spark.createDataFrame([(k,) for k in entries] + [("absent",)], "w string")
    got = {r.w: r.v for r in df.select("w", table.lookup(F.col("w")).alias("v")).collect()}
    assert all(got[k] == v for k, v in entries.items()) and got["absent"] is None


def test_lookup_tables_find_their_keys_and_no_others(spark):
    table = LookupTable({f"word{i}": i for i in range(40)}, "int")
    assert len([place for place in range(2_000) if table.may_hold(f"other{place}")]) < 400  # most cost no scan
    rows = spark.range(80).select("id", table.lookup(F.concat(F.lit("word"), F.col("id").cast("string"))).alias("found"))
    assert {row.id: row.found for row in rows.collect()} == {i: i if i < 40 else None for i in range(80)}
    assert rows.select(LookupTable({}, "int").lookup(F.lit("word")).alias("found")).first().found is None


def test_link_ids_written_as_numbers_or_otherwise(spark):
    cells = {"12": 12, "-3": -3, "12,x": 12, "012": 12, "+5": 5, " 7 ,8": 7, "12.9": 12, "\x007": None, "1e3": None, ",4": None,
             "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "": None, "NaN": None}
    df = spark.createDataFrame(list(cells.items()), "cell string, expected long")
    assert {row.cell: row.id for row in df.select("cell", tx.first_link_id("cell").alias("id")).collect()} == cells
