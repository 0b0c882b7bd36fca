"""Tables that follow arriving export files, against a batch run over the same rows."""

import os

import pytest

from tests.conftest import tweets_frame
from threadline.operators.cleaning import clean_messages, scan_first_rows
from threadline.operators.threading import thread_conversations

KEYS = {"cleaned_messages": "tweet_id", "conversation_features": "conversation_id", "customer_features": "customer_id",
        "agent_features": "agent_id"}


def _rows(table, columns, key):
    found = table.select(*columns).orderBy(key).collect()
    return [tuple(round(value, 9) if isinstance(value, float) else value for value in row) for row in found]


@pytest.mark.parametrize("n", [1, 2, 7, 150, 299, 300, 1000])
def test_first_rows_by_position(spark, n):
    # Positions far apart and close together, some rows twice, one without a position.
    places = [number**5 for number in range(150)] + [150**5 + number // 2 for number in range(150)]
    rows = [(place % 9, "a", "True", None, str(place), None, None, place) for place in places]
    found = scan_first_rows(tweets_frame(spark, [*rows, (1, "a", None, None, "x", None, None, None)]).repartition(5), n).collect()
    assert sorted(row.row_seq for row in found) == sorted(places)[:n]
    assert all(row.text == str(row.row_seq) for row in found)
