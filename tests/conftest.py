import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from threadline.session import build_session

    session = build_session(master="local[4, 2]", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


TWEET_COLUMNS = ["tweet_id", "author_id", "inbound", "created_at", "text",
                 "response_tweet_id", "in_response_to_tweet_id", "row_seq"]


def tweets_frame(spark, rows):
    """Export rows (tuples in TWEET_COLUMNS order) as a DataFrame with the export schema."""
    from threadline.schemas import TWEETS

    return spark.createDataFrame(rows, TWEETS)
