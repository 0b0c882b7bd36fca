"""Alerts on late replies while export files arrive, against a plain Python version. The messages are made up."""

import datetime
import random

import pytest

from tests.conftest import tweets_frame
from threadline.session import scratch_path
from threadline.streaming.alerts import late_replies, stream_late_replies

START = datetime.datetime(2023, 1, 1)


def _messages(pick):
    for row in range(400):
        minute = None if row % 17 == 0 else pick.choice([0, 60, 61, pick.randint(0, 200)])
        opens = pick.random() < 0.4
        yield (pick.randint(0, 350), f"c{row}", str(opens or pick.random() < 0.2), minute, "hello", None,
               None if opens else str(pick.randint(0, 350)), row)


def _expected(rows, limit):
    first = {}
    for row in rows:
        first.setdefault(row[0], row)
    replies = {}
    for _, _, inbound, minute, _, _, parent, _ in first.values():
        if inbound == "False" and minute is not None:
            replies.setdefault(int(parent), []).append(minute)
    alerts = {}
    for tweet, author, inbound, minute, _, _, parent, _ in first.values():
        if inbound == "True" and parent is None and minute is not None:
            replied = min(replies.get(tweet, [9999]))
            if replied > minute + limit:
                alerts[tweet] = (author, START + datetime.timedelta(minutes=minute + limit),
                                 None if replied == 9999 else START + datetime.timedelta(minutes=replied))
    return alerts


@pytest.mark.parametrize("files", [2, 5])
def test_alerts_do_not_depend_on_arrival(spark, files):
    rows = list(_messages(random.Random(files)))
    source, root, checkpoint = (scratch_path(spark, f"test-alerts-{name}") for name in ("source", "root", "checkpoint"))
    assert late_replies(spark, root).count() == 0
    size = len(rows) // files
    for part in range(files):
        timed = [(*row[:3], row[3] if row[3] is None else str(START + datetime.timedelta(minutes=row[3])), *row[4:])
                 for row in rows[part * size:(part + 1) * size]]
        tweets_frame(spark, timed).coalesce(1).write.mode("append").parquet(source)
        if part != 1:  # the job stops in between and finds two files when it resumes
            found = stream_late_replies(spark, source, root, checkpoint, files_per_batch=1)
            seen = rows[:(part + 1) * size]
            assert {row.tweet_id: tuple(row)[1:] for row in found.collect()} == _expected(seen, 60)
    found = stream_late_replies(spark, source, root, checkpoint, limit_minutes=5).collect()
    assert {row.tweet_id: tuple(row)[1:] for row in found} == _expected(rows, 5) and len(found) == len(_expected(rows, 5))
