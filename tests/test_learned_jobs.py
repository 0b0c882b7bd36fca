"""Reply suggestions, learned intents and segment moves on made-up rows, by value."""

import datetime
import random

import numpy as np
import pytest
from threadline.operators.learned_intents import learn_intents
from threadline.operators.segments import segment_moves
from threadline.schemas import SEGMENT_FEATURES
from threadline.session import ship_by_value

ship_by_value(__name__)


def _letters(texts):
    return np.array([[text.count(letter) for letter in "abcd"] for text in texts], np.float32).reshape(len(texts), 4)


TURNS = "conversation_id long, turn_index int, speaker string, text string"


def test_intents_are_learned_from_rules_outside_the_held_back_ids(spark):
    texts = ["parcel refund wanted", "app crash again", "PARCEL wanted", "parcel wanted", "app again", "", "zebra"]
    rows = [(5 * number + 1 + number % 4, 0, "customer", texts[number % len(texts)]) for number in range(140)]
    rows += [(5 * number, 0, "customer", "cancel it") for number in range(1, 5)]  # seen in held-back conversations only
    found = {row.conversation_id: row for row in learn_intents(spark.createDataFrame(rows, TURNS)).collect()}
    said = {conversation: text for conversation, _, _, text in rows}
    assert found.keys() == said.keys()
    assert {row.model_intent for row in found.values()} == {"Refund", "Technical Issue"}
    for conversation, row in found.items():
        likely = {"parcel wanted": "Refund", "app again": "Technical Issue"}.get(said[conversation].lower())
        assert likely is None or (row.rule_intent, row.intent) == ("Other", likely)
        assert row.intent == (row.rule_intent if row.rule_intent != "Other" else row.model_intent if row.confidence >= 0.5 else "Other")
    assert len({(row.model_intent, row.confidence) for key, row in found.items() if said[key].lower() == "parcel wanted"}) == 1


def test_intents_with_one_label_or_none(spark):
    for text, expected in (("hello", (None, None, "Other")), ("refund", ("Refund", 1.0, "Refund"))):
        turns = spark.createDataFrame([(1, 0, "customer", text), (2, 0, "customer", "hello")], TURNS)
        assert {row.conversation_id: tuple(row)[2:] for row in learn_intents(turns).collect()}[2] == expected


def test_later_customers_join_the_nearest_earlier_segment(spark):
    pick = random.Random(6)
    cut = datetime.datetime(2023, 2, 1)
    columns = ["final_sentiment", "sentiment_improvement", "num_messages", "first_response_time_sec"]
    rows = [(f"c{pick.randrange(60)}" if number % 31 else None, None if number % 29 == 0 else cut + datetime.timedelta(hours=pick.choice([-90, -1, 0, 50])),
             pick.choice(["Refund", "Other"]), pick.choice([-0.5, 0.1, 0.6]), pick.random(), pick.randint(2, 9), pick.choice([None, 60.0, 4000.0]))
            for number in range(200)]
    schema = "customer_id string, started_at timestamp, intent string, " + ", ".join(f"{name} double" for name in columns)
    cf = spark.createDataFrame([(*row[:5], float(row[5]), row[6]) for row in rows], schema)
    moves = {row.customer_id: row for row in segment_moves(cf, cut).collect()}

    def features(later):
        table = {}
        for customer in {row[0] for row in rows if row[0] and row[1] and (row[1] >= cut) == later}:
            own = [row for row in rows if row[0] == customer and row[1] and (row[1] >= cut) == later]
            waits = [row[6] for row in own if row[6] is not None]
            table[customer] = [len(own), *(np.mean([row[place] for row in own]) for place in (3, 4, 5)), np.mean(waits) if waits else 0.0,
                               sum(row[3] < 0 for row in own), sum(row[2] == "Refund" for row in own)]
        return table

    assert SEGMENT_FEATURES == ["conversation_count", "avg_sentiment", "avg_sentiment_improvement", "avg_conversation_length",
                                "avg_response_time_sec", "negative_conversations", "refund_requests"]
    earlier, later = features(False), features(True)
    assert moves.keys() == earlier.keys() | later.keys()
    mean, spread = np.mean(list(earlier.values()), axis=0), np.std(list(earlier.values()), axis=0)
    points = {customer: (np.array(values) - mean) / spread for customer, values in earlier.items()}
    segments = {moves[customer].segment_before: moves[customer].name_before for customer in earlier}
    centres = {segment: np.mean([points[c] for c in earlier if moves[c].segment_before == segment], axis=0) for segment in segments}
    assert len(segments) == 4
    for customer, row in moves.items():
        assert (row.segment_before is None) == (customer not in earlier) and (row.segment_after is None) == (customer not in later)
        if customer in later:
            gaps = {segment: np.linalg.norm((np.array(later[customer]) - mean) / spread - centre) for segment, centre in centres.items()}
            assert gaps[row.segment_after] == pytest.approx(min(gaps.values()), abs=1e-6) and row.name_after == segments[row.segment_after]
    only_later = segment_moves(cf, datetime.datetime(2020, 1, 1)).collect()
    assert only_later and all(tuple(row)[1:] == (None,) * 4 for row in only_later)
