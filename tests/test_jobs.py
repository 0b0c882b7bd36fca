"""Named jobs over the small tables: what they write, and report values recomputed in plain Python."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from threadline.plans import jobs
from threadline.schemas import SEGMENT_FEATURES


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return jobs.features_table(spark, small_dir).collect()


def test_jobs_write_their_tables(spark, small_dir):
    for job in (jobs.clean_table, jobs.conversation_lines, jobs.features_table, jobs.customers_table, jobs.agents_table,
                jobs.quarantine_rejected_messages, jobs.segments_table):
        table = job(spark, small_dir)
        assert table.inputFiles() and table.count() > 0
    lines = {row.conversation_id: row.turns for row in jobs.conversation_lines(spark, small_dir).collect()}
    assert lines == {row.conversation_id: row.turns for row in jobs.thread_conversations(spark, small_dir).collect()}
    scaling, centres = jobs.segment_fit(spark, small_dir)
    assert sorted(row.feature for row in scaling.collect()) == sorted(SEGMENT_FEATURES)
    assert centres.count() == 7 * jobs.segments_table(spark, small_dir).select("segment").distinct().count()


def test_reports_by_product_and_segment(spark, small_dir, features):
    by_product, by_pair = defaultdict(list), defaultdict(list)
    for row in features:
        for product in set(row.products):
            by_product[product].append(row.final_sentiment)
            by_pair[row.intent, product].append(row.final_sentiment)
    found = {row.product: row.avg_final_sentiment for row in jobs.product_sentiment(spark, small_dir).collect()}
    assert found == pytest.approx({product: fmean(scores) for product, scores in by_product.items()})
    pairs = {(row.intent, row["product"]): row.conversations for row in jobs.intent_product_matrix(spark, small_dir).collect()}
    assert pairs == {pair: len(scores) for pair, scores in by_pair.items()}

    segments = jobs.segments_table(spark, small_dir).collect()
    sizes = {row.segment_name: row.customers for row in jobs.segment_sizes(spark, small_dir).collect()}
    assert sizes == Counter(row.segment_name for row in segments)
    view = {row.customer_id: (row.conversation_count, row.segment_name) for row in jobs.customer_segment_view(spark, small_dir).collect()}
    assert view == {row.customer_id: (row.conversation_count, row.segment_name) for row in segments}


def test_detail_of_the_longest_conversation(spark, small_dir, features):
    longest = min(features, key=lambda row: (-row.num_messages, row.conversation_id))
    detail = jobs.conversation_detail(spark, small_dir).collect()
    assert len(detail) == longest.num_messages and {row.intent for row in detail} == {longest.intent}
    assert " ".join(row.text for row in sorted(detail, key=lambda row: row.turn_index)) == longest.full_text
