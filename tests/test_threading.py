"""Reply-chain threading against a sequential walk, plus cleaning and timing edge cases."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import tweets_frame
from threadline.operators import cleaning, features, threading


def sequential_threads(messages):
    """messages: {id: (inbound, created_at, row_seq, reply_id, parent_id)} -> {conv_id: [ids]}."""
    openers = [i for i, m in messages.items() if m[0] and m[4] is None]
    far = datetime.datetime(9999, 1, 1)
    openers.sort(key=lambda i: (messages[i][1] is None, messages[i][1] or far, messages[i][2]))
    chains = {}
    for cid, o in enumerate(openers, start=1):
        seen, chain, cur = set(), [], o
        while cur is not None and cur in messages and cur not in seen:
            seen.add(cur)
            chain.append(cur)
            cur = messages[cur][3]
        chains[cid] = chain
    return chains


def as_rows(messages):
    rows = []
    for tid, (inbound, ts, seq, reply, parent) in messages.items():
        rows.append((tid, f"user{tid % 3}" if inbound else "agentA", "True" if inbound else "False",
                     ts.strftime("%Y-%m-%d %H:%M:%S") if ts else None, f"message {tid}",
                     None if reply is None else str(reply), None if parent is None else str(parent), seq))
    return rows


def spark_chains(spark, messages):
    clean = cleaning.clean_messages(tweets_frame(spark, as_rows(messages)))
    numbered = threading.number_conversations(threading.find_openers(clean), partitions=3)
    walked = threading.walk_reply_chains(clean, numbered).collect()
    out = {}
    for r in sorted(walked, key=lambda r: (r.conversation_id, r.turn_index)):
        out.setdefault(r.conversation_id, []).append(r.tweet_id)
    return out


T0 = datetime.datetime(2023, 1, 2, 9, 0, 0)


def test_cycles_shared_tails_and_missing_links(spark):
    m = {
        1: (True, T0, 1, 2, None), 2: (False, T0, 2, 3, 1), 3: (True, T0, 3, 2, 2),  # 1 -> 2 -> 3 -> 2
        10: (True, T0 + datetime.timedelta(minutes=1), 10, 12, None),
        11: (True, T0 + datetime.timedelta(minutes=1), 11, 12, None),  # same time: export order
        12: (False, T0, 12, 99, 10),  # reply 99 is missing: chain stops
        20: (True, None, 20, 21, None), 21: (False, T0, 21, None, 20),  # null time numbered last
        30: (True, T0, 30, None, 5),  # parent set but missing: not an opener
        40: (True, T0, 40, 40, None),  # self link: one turn
    }
    got = spark_chains(spark, m)
    assert got == sequential_threads(m)
    assert got[1] == [1, 2, 3]
    assert got[2] == [40] and got[3] == [10, 12] and got[4] == [11, 12] and got[5] == [20, 21]


def test_long_chain(spark):
    n = 300
    m = {i: (i == 1, T0 + datetime.timedelta(seconds=i), i, i + 1 if i < n else None, None if i == 1 else i - 1)
         for i in range(1, n + 1)}
    got = spark_chains(spark, m)
    assert got == {1: list(range(1, n + 1))}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.data())
def test_random_graphs_match_sequential_walk(spark, data):
    n = data.draw(st.integers(min_value=2, max_value=25))
    ids = list(range(1, n + 1))
    m = {}
    for i in ids:
        inbound = data.draw(st.booleans())
        reply = data.draw(st.one_of(st.none(), st.sampled_from(ids + [1000])))
        parent = data.draw(st.one_of(st.none(), st.sampled_from(ids)))
        minute = data.draw(st.one_of(st.none(), st.integers(0, 3)))
        ts = None if minute is None else T0 + datetime.timedelta(minutes=minute)
        m[i] = (inbound, ts, i, reply, parent)
    assert spark_chains(spark, m) == sequential_threads(m)


def test_first_copy_decides_and_quarantine_reasons(spark):
    # Made-up export rows for the test: a deleted first copy, a missing token, a link-only text.
    rows = [
        (1, "u1", "True", "2023-01-02 10:00:00", "This Tweet is unavailable", None, None, 1),
        (1, "u1", "True", "2023-01-02 10:00:00", "real text", None, None, 2),
        (2, "u2", "True", "2023-01-02 10:00:00", "NA", None, None, 3),
        (3, "u3", "1", "2023-01-02 10:00:00", "@brand https://x.y/z", None, None, 4),
        (4, "u4", "TRUE", "2023-01-02 10:00:00", "RT kept text", None, None, 5),
        (4, "u4", "TRUE", "2023-01-02 10:00:00", "later copy", None, None, 6),
        (None, "u5", "TRUE", "2023-01-02 10:00:00", "no id", None, None, 7),
    ]
    tw = tweets_frame(spark, rows)
    kept = cleaning.clean_messages(tw).collect()
    assert [(r.tweet_id, r.clean_text, r.inbound) for r in kept] == [(4, "RT kept text", True)]
    reasons = {r.row_seq: r.reason for r in cleaning.quarantine_rejected_messages(tw).collect()}
    assert reasons == {1: "deleted_marker", 2: "later_copy", 3: "missing_text", 4: "empty_after_cleaning",
                       6: "later_copy", 7: "null_id"}


def test_first_response_starts_at_customer_turn_before_reply(spark):
    base = datetime.datetime(2023, 1, 2, 9, 0, 0)
    turns = spark.createDataFrame([
        (1, 0, 10, "customer", "c1", "hi", base),
        (1, 1, 11, "customer", "c1", "hello?", base + datetime.timedelta(seconds=60)),
        (1, 2, 12, "agent", "a1", "yes", base + datetime.timedelta(seconds=100)),
        (1, 3, 13, "customer", "c1", "thanks", base + datetime.timedelta(seconds=50)),
        (2, 0, 20, "customer", "c2", "x", base),
        (2, 1, 21, "customer", "c2", "y", base),
    ], "conversation_id long, turn_index int, tweet_id long, speaker string, author_id string, text string, "
       "created_at timestamp")
    frt = {r[0]: r[1] for r in features.first_response_time(turns).collect()}
    res = {r[0]: r[1] for r in features.resolution_time(turns).collect()}
    prof = {r.conversation_id: r for r in features.conversation_profile(turns).collect()}
    assert frt == {1: 40.0, 2: None}
    assert res == {1: 50.0, 2: 0.0}
    assert prof[2].agent_id is None and prof[1].agent_id == "a1" and prof[1].num_customer_messages == 3
    intents = {r.conversation_id: r.intent for r in features.conversation_intent(turns).collect()}
    assert intents == {1: "Other", 2: "Other"}
    assert features.conversation_text(turns).where(F.col("conversation_id") == 1).first()[1] == \
        "hi hello? yes thanks"
