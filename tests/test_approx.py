"""Approximate jobs stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from ripplog.plans import batch_log, batch_ops
from ripplog.sources.log import read_table, topic_records


def test_approx_distinct_keys(spark, sf001):
    est = {r.topic: r.est_keys for r in batch_log.approx_distinct_keys(spark, sf001).collect()}
    exact = {r.topic: r.n for r in read_table(spark, sf001, "topic_records").where("key is not null")
             .groupBy("topic").agg(F.count_distinct("key").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for t, n in exact.items():
        assert abs(est[t] - n) <= 0.05 * n


def test_approx_active_devices_daily(spark, sf001):
    est = {r.day: r.est_devices for r in batch_ops.approx_active_devices_daily(spark, sf001).collect()}
    recs = read_table(spark, sf001, "topic_records").where("topic = 'device-heartbeat' and key is not null")
    exact = {r.day: r.n for r in recs.groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count_distinct("key").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_approx_latency_percentiles(spark, sf001):
    got = {r.run: r for r in batch_ops.approx_latency_percentiles(spark, sf001).collect()}
    r = read_table(spark, sf001, "send_receipts").dropDuplicates().where("acked_at is not null")
    lat = r.select("run", ((F.unix_micros("acked_at") - F.unix_micros("sent_at")) / 1000.0).alias("ms"))
    by_run = {}
    for row in lat.collect():
        by_run.setdefault(row.run, []).append(row.ms)
    assert got.keys() == by_run.keys()
    for run, vals in by_run.items():
        s = sorted(vals)
        n = len(s)
        assert got[run].n == n
        for q, name in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(s) if v == got[run][name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_word_topk(spark, sf001):
    got = {r.word: r.est_count for r in batch_log.approx_word_topk(spark, sf001).collect()}
    exact = {r.word: r["count"] for r in batch_log.word_count(spark, sf001).collect()}
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.001 * total
    c20 = sorted(exact.values(), reverse=True)[19]
    for w, c in exact.items():
        if c > c20 + 0.002 * total:
            assert w in got
    assert topic_records(spark, sf001, "text-lines").count() > 0
