"""Properties of the learned and approximate jobs on the small tables."""

import math

from pyspark.sql import functions as F

from threadline.plans import jobs
from threadline.schemas import SEGMENT_FEATURES


def test_segments_are_a_local_optimum(spark, small_dir):
    z = {r.customer_id: [r[f"z_{c}"] for c in SEGMENT_FEATURES] for r in jobs.standardize_features(spark, small_dir).collect()}
    fit = jobs.fit_segments(spark, small_dir).collect()
    seg = {r.customer_id: r.segment for r in fit}
    k = len(set(seg.values()))
    assert set(seg.values()) == set(range(k)) and k == min(4, len(z))
    means = {}
    for s in range(k):
        members = [z[c] for c in z if seg[c] == s]
        means[s] = [sum(col) / len(members) for col in zip(*members)]

    def d2(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    for cid, vec in z.items():
        best = min(range(k), key=lambda s: (round(d2(vec, means[s]), 9), s))
        assert best == seg[cid] or math.isclose(d2(vec, means[best]), d2(vec, means[seg[cid]]), abs_tol=1e-9)
    inertia = sum(d2(z[c], means[seg[c]]) for c in z)
    assert math.isclose(fit[0].inertia, inertia, rel_tol=1e-6)


def test_topics_sizes_and_numbering(spark, small_dir):
    topics = jobs.discover_topics(spark, small_dir)
    n = topics.count()
    m = max(10, n // 1000)
    sizes = {r.topic: r["count"] for r in topics.groupBy("topic").count().collect()}
    kept = sorted((t for t in sizes if t != -1))
    assert kept == list(range(len(kept)))
    assert all(sizes[t] >= m for t in kept)
    assert [sizes[t] for t in kept] == sorted((sizes[t] for t in kept), reverse=True)
    texts = jobs.features_table(spark, small_dir).select("conversation_id", "full_text")
    per_text = texts.join(topics, "conversation_id").groupBy("full_text").agg(F.countDistinct("topic").alias("n"))
    assert per_text.where(F.col("n") > 1).count() == 0


def test_quantiles_are_within_one_percent_of_exact_ranks(spark, small_dir):
    cf = jobs.features_table(spark, small_dir)
    values = {}
    for r in cf.where(F.col("agent_id").isNotNull() & F.col("first_response_time_sec").isNotNull()).collect():
        values.setdefault(r.agent_id, []).append(r.first_response_time_sec)
    for r in jobs.approx_response_time_quantiles(spark, small_dir).collect():
        data = sorted(values[r.agent_id])
        assert r.responses == len(data)
        for q, got in [(0.5, r.p50), (0.9, r.p90)]:
            target = math.ceil(q * len(data))
            ranks = [i + 1 for i, v in enumerate(data) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * len(data))


def test_distinct_customer_counts(spark, small_dir):
    cf = jobs.features_table(spark, small_dir)
    exact = {}
    for r in cf.where(F.col("agent_id").isNotNull() & F.col("customer_id").isNotNull()
                      & F.col("started_at").isNotNull()).collect():
        d = r.started_at.date()
        week = d.toordinal() - d.weekday()
        exact.setdefault((r.agent_id, week), set()).add(r.customer_id)
    got = {(r.agent_id, r.week_start.toordinal()): r.customers
           for r in jobs.approx_distinct_customers_per_agent(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for key, customers in exact.items():
        n = len(customers)
        assert got[key] == n if n < 100 else abs(got[key] - n) <= 0.05 * n
