"""Reply trees, waiting customers and repeated contacts on random made-up data, against plain Python versions."""

import datetime
import random
from collections import defaultdict

from threadline.operators import service

START = datetime.datetime(2023, 1, 1, 21)


def _minutes(count):
    return START + datetime.timedelta(minutes=count)


def _expected_trees(parents, inbound):
    rows, sizes = {}, defaultdict(int)
    for message in parents:
        at, depth, seen = message, 0, set()
        while at not in seen and parents[at] in parents:
            seen.add(at)
            at, depth = parents[at], depth + 1
        if at in seen:
            rows[message] = (None, None, "cycle")
            continue
        kind = "parent_missing" if parents[at] is not None else "customer" if inbound[at] else "support"
        rows[message] = (at, depth, kind)
        sizes[at] += 1
    return {message: (*row, sizes[row[0]] or None) for message, row in rows.items()}


def test_waiting_customers_are_counted_across_days(spark):
    pick = random.Random(8)
    messages = [(number, pick.choice(["customer", "customer", "agent"]), pick.randint(0, 3000)) for number in range(400)]
    authors = {number: f"h{number % 3}" for number, *_ in messages}
    turns, waits = [], set()
    for conversation in range(150):
        chain = pick.sample(messages, pick.randint(2, 8)) if conversation % 10 else messages[:6]
        asked = None
        for place, (number, speaker, minute) in enumerate(chain):
            minute = None if number % 23 == 0 else minute
            turns.append((conversation, place, number, speaker, authors[number], None if minute is None else _minutes(minute)))
            if speaker == "customer":
                asked = asked or (number, minute)
            elif asked:
                if minute is not None and asked[1] is not None and minute > asked[1]:
                    waits.add((authors[number], asked, (number, minute)))
                asked = None
    expected = {}
    for agent, (_, start), _ in waits:
        day = _minutes(start).date()
        waiting = sum(other == agent and begin <= start < end for other, (_, begin), (_, end) in waits)
        count, peak = expected.get((agent, day), (0, 0))
        expected[agent, day] = (count + 1, max(peak, waiting))
    table = spark.createDataFrame(turns, "conversation_id long, turn_index int, tweet_id long, speaker string, author_id string, "
                                         "created_at timestamp")
    assert {(row.agent_id, row.day): (row.waits, row.peak_waiting) for row in service.peak_waiting_by_day(table).collect()} == expected


def test_contacts_repeat_within_days(spark):
    pick = random.Random(9)
    hours = [0, 0, 1, 24, 48, 49, 72, 96, 97]
    rows = [(pick.choice(["h1", "h2", None]), pick.choice(["c1", "c2", "c3", None]), pick.choice(["Refund", "Other"]),
             None if number % 19 == 0 else START + datetime.timedelta(hours=pick.choice(hours) + 500 * (number % 4)))
            for number in range(120)]
    expected = defaultdict(lambda: [0, 0])
    for agent, customer, intent, start in rows:
        if agent and customer and start:
            expected[agent, intent][0] += 1
            expected[agent, intent][1] += any(
                (customer, intent) == row[1:3] and row[3] and 0 < (row[3] - start).total_seconds() <= 2 * 86_400 for row in rows)
    table = spark.createDataFrame(rows, "agent_id string, customer_id string, intent string, started_at timestamp")
    found = {(row.agent_id, row.intent): [row.conversations, row.repeated] for row in service.repeat_contacts(table, days=2).collect()}
    assert found == dict(expected)
