"""The export without customer ids. The messages are made up."""

from tests.conftest import tweets_frame
from threadline.operators.cleaning import clean_messages
from threadline.operators.sharing import share_export
from threadline.sources.tables import read_input

TEXTS = [
    ("107", "True", "@BrandCare and @brandcare, ask @1070", "@BrandCare and @c0, ask @c3"),
    ("BrandCare", "0", "@107 @107é@200 mail a@107.com", "@c1 @c0@c2 mail a@c1.com"),
    ("200", "maybe", "@107https://t.example/@200?x=@ and @https://t.example", "@c1https://t.example/@c2?x=@ and @https://t.example"),
    ("1070", None, "@@107_ @107http @107", "@@c0 @c0 @c1"),
    ("107", "1", None, None),
    ("107", "1", "", ""),
    ("BrandCare", "True", "no mention\n at all @", "no mention\n at all @"),
    ("200", "1", "@" + "a" * 50_000, "@c0"),
]


def test_customers_get_pseudonyms(spark):
    rows = [(number % 5, author, inbound, None, text, "9", None, number) for number, (author, inbound, text, _) in enumerate(TEXTS)]
    names = {"107": "c1", "200": "c2", "1070": "c3", "BrandCare": "BrandCare"}
    expected = [(number % 5, names[author], inbound, None, text, "9", None, number)
                for number, (author, inbound, _, text) in enumerate(TEXTS)]
    assert sorted(map(tuple, share_export(tweets_frame(spark, rows)).collect()), key=lambda row: row[-1]) == expected
    repeated = share_export(tweets_frame(spark, rows + rows[:2]))
    assert sorted(map(tuple, repeated.collect()), key=lambda row: row[-1]) == sorted(expected + expected[:2], key=lambda row: row[-1])
    assert share_export(tweets_frame(spark, [])).count() == 0


def test_the_copy_is_cleaned_like_the_original(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        tweets = read_input(spark, folder, "tweets")
        shared = share_export(tweets)
        assert shared.schema.simpleString() == tweets.schema.simpleString()
        before, after = (clean_messages(table).drop("author_id", "text") for table in (tweets, shared))
        assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
        customers = tweets.where("lower(inbound) in ('true', '1')").select("author_id").distinct()
        support = tweets.where("lower(inbound) in ('false', '0')").select("author_id")
        assert shared.join(customers.join(support, "author_id", "left_anti"), "author_id", "left_semi").count() == 0
