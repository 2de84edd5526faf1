"""Consumer progress and delivery audits on small hand-made inputs."""

from datetime import timedelta

from pyspark.sql import functions as F

from ripplog.operators import delivery, log, progress
from ripplog.sources.schemas import CONSUMER_COMMITS, CONSUMER_DELIVERIES, SEND_RECEIPTS

from .helpers import at, log_rows, rows_of


def commits(spark, rows):
    return spark.createDataFrame([(g, t, p, o, at(s), "m") for g, t, p, o, s in rows], CONSUMER_COMMITS)


def test_lag_golden(spark):
    recs = log_rows(spark, [("t", p, o, 0.0, "k", "v") for p in range(3) for o in (0, 999 if p == 0 else 999)] +
                    [("t", 2, 1499, 0.0, "k", "v")])
    ext = log.end_offsets(recs)
    c = commits(spark, [("g1", "t", 0, 200, 1), ("g1", "t", 1, 1000, 1), ("g1", "t", 2, 1000, 1),
                        ("g2", "t", 0, None, 1), ("g3", "t", 9, 5, 1)])
    got = rows_of(progress.consumer_lag(c, ext), "group", "partition", "current_offset", "end_offset", "lag")
    assert got == [("g1", 0, 200, 1000, 800), ("g1", 1, 1000, 1000, 0), ("g1", 2, 1000, 1500, 500),
                   ("g2", 0, None, 1000, 1000), ("g3", 9, 5, None, None)]


def test_latest_commit_wins_ties_to_larger(spark):
    c = commits(spark, [("g", "t", 0, 5, 10), ("g", "t", 0, 9, 10), ("g", "t", 0, 2, 20), ("g", "t", 0, None, 30)])
    assert progress.current_offsets(c).first().current_offset == 2
    c2 = commits(spark, [("g", "t", 0, 5, 10), ("g", "t", 0, 9, 10)])
    assert progress.current_offsets(c2).first().current_offset == 9


def test_poison_pill_resume_and_reset(spark):
    vals = ['{"paymentId":"pay-1","amount":1}', '{"paymentId":"pay-2","amount":2}', "POISON",
            '{"paymentId":"pay-3","amount":3}', '{"paymentId":"pay-4","amount":4}']
    recs = log_rows(spark, [("payments", 0, i, float(i), "acct", v) for i, v in enumerate(vals)])
    c = commits(spark, [("billing", "payments", 0, 2, 10)])
    lag = progress.consumer_lag(c, log.end_offsets(recs)).first()
    assert lag.lag == 3
    routed = delivery.dead_letter_split(recs, delivery.payment_reason(F.col("value")), "payments", "processed")
    assert rows_of(routed.where("route = 'dlq'"), "offset", "reason", "target_topic") == [
        (2, "unparseable", "payments-dlq")]
    assert routed.count() == 5
    plan = progress.offset_reset(c, recs, ["shift+1", "shift-100", "earliest", "latest", "datetime", "to:4", "to:99"],
                                 F.lit(at(3)).cast("timestamp"))
    assert rows_of(plan, "strategy", "new_offset") == [("datetime", 3), ("earliest", 0), ("latest", 5),
                                                        ("shift+1", 3), ("shift-100", 0), ("to:4", 4), ("to:99", 5)]
    reset = commits(spark, [("billing", "payments", 0, 3, 20)]).unionByName(c)
    resumed = progress.resume_from_commit(reset, recs)
    assert [r.offset for r in resumed.orderBy("offset").collect()] == [3, 4]


def deliveries(spark, rows):
    return spark.createDataFrame([(r, w, at(s), "orders", 0, o, m) for r, w, s, o, m in rows], CONSUMER_DELIVERIES)


def test_duplicates_and_idempotence(spark):
    rows = [("run-1", "worker-a", i, i, f"order-{i}") for i in range(1, 11)]
    rows += [("run-1", "worker-a", 100 + i, i, f"order-{i}") for i in range(1, 11)]
    d = deliveries(spark, rows)
    assert delivery.duplicate_report(d).count() == 10
    actions = rows_of(delivery.idempotent_consume(d), "action")
    assert actions.count(("PROCESS",)) == 10 and actions.count(("SKIP",)) == 10
    ledger = spark.createDataFrame([("order-1",)], "message_id string")
    assert delivery.idempotent_consume(d, ledger).where("action = 'PROCESS'").count() == 9


def test_redelivery_overlap(spark):
    rows = [("run-1", w, i, i, f"task-{i}") for i in range(40) for w in ("worker-a", "worker-b")]
    rows += [("run-1", "worker-a", 50, 50, "task-50"), ("run-2", "worker-b", 1, 1, "task-1")]
    assert delivery.redelivery_overlap(deliveries(spark, rows)).count() == 40


def test_guarantee_audit(spark):
    recs = log_rows(spark, [("orders", 0, i, float(i), "k", f"o{i}") for i in range(6)] +
                    [("orders", 0, 6, 6.0, None, None, 1, "COMMIT")])
    d = deliveries(spark, [("exact", "worker-a", i, i, f"o{i}") for i in range(6)] +
                   [("twice", "worker-a", i, i, f"o{i}") for i in range(6)] + [("twice", "worker-b", 9, 2, "o2")] +
                   [("gap", "worker-a", i, i, f"o{i}") for i in (0, 1, 4, 5)])
    got = rows_of(delivery.delivery_guarantee_audit(d, recs), "run", "missing", "duplicated", "guarantee")
    assert got == [("exact", 0, 0, "exactly_once"), ("gap", 2, 0, "at_most_once"), ("twice", 0, 1, "at_least_once")]


def test_send_reconcile_golden(spark):
    base = at(0)
    rows = []
    for i in range(20):
        rows.append(("acks1", "1", "producer_send_success", base, base + timedelta(milliseconds=2), "payments", 0, i,
                     "k", f"v{i}", 100, None))
        rows.append(("acks0", "0", "producer_send_success", base, None, "payments", None, -1, "k", f"w{i}", 100, None))
    rows.append(("acks1", "1", "producer_send_error", base, None, "payments", None, None, "k", "lost", 100, "boom"))
    receipts = spark.createDataFrame(rows + rows[:1], SEND_RECEIPTS)
    stored = log_rows(spark, [("payments", 0, i, 0.0, "k", f"v{i}") for i in range(20)] +
                      [("payments", 0, 20 + i, 0.0, "k", f"w{i}") for i in range(15)])
    got = rows_of(delivery.send_reconcile(receipts, stored), "run", "sent", "acked", "unconfirmed", "failed",
                  "stored", "lost")
    assert got == [("acks0", 20, 0, 20, 0, 15, 5), ("acks1", 21, 20, 0, 1, 20, 1)]


def test_nearest_rank_percentiles_brute_force(spark):
    import math
    import random
    rnd = random.Random(11)
    vals = {"a": [rnd.randint(0, 50) / 4 for _ in range(333)], "b": [3.0], "c": [1.0, 2.0]}
    df = spark.createDataFrame([(k, v) for k, vs in vals.items() for v in vs], "run string, x double")
    qs = [0.5, 0.95, 0.99, 0.999]
    got = {r.run: r for r in delivery.exact_percentiles(df, ["run"], "x", qs, ["p50", "p95", "p99", "p999"], 0.5)
           .collect()}
    for k, vs in vals.items():
        s = sorted(vs)
        for q, n in zip(qs, ["p50", "p95", "p99", "p999"]):
            assert got[k][n] == s[math.ceil(q * len(s)) - 1]
