"""Log housekeeping on small hand-made logs with known answers."""

from pyspark.sql import functions as F

from ripplog.operators import log
from ripplog.sources.log import distinct_records, topic_scan

from .helpers import log_rows, rows_of


def prices(spark):
    # Offsets 0-7: sku1=10, sku2=20, sku1=11, sku1=12, sku2=21, sku3=30, 31, 32; then a sku1 tombstone.
    vals = [("sku1", 10), ("sku2", 20), ("sku1", 11), ("sku1", 12), ("sku2", 21), ("sku3", 30), ("sku3", 31),
            ("sku3", 32)]
    rows = [("prices", 0, i, float(i), k, f"price-{v}") for i, (k, v) in enumerate(vals)]
    return rows


def test_compaction_cleaning_point(spark):
    df = log_rows(spark, prices(spark)).drop("topic", "headers", "producer_id", "marker")
    assert [r[0] for r in log.compact(df, 5).orderBy("offset").select("offset").collect()] == [3, 4, 5, 6, 7]
    assert [r[0] for r in log.compact(df).orderBy("offset").select("offset").collect()] == [3, 4, 7]


def test_compaction_is_idempotent_and_keeps_snapshot(spark):
    rows = prices(spark) + [("prices", 0, 8, 8.0, "sku1", None), ("prices", 0, 9, 9.0, None, "orphan"),
                            ("prices", 0, 10, 10.0, "sku2", None), ("prices", 0, 11, 11.0, "sku2", "price-22")]
    df = log_rows(spark, rows).drop("topic", "headers", "producer_id", "marker")
    once = log.compact(df)
    twice = log.compact(once)
    assert rows_of(once, "offset") == rows_of(twice, "offset")
    snap = rows_of(log.table_snapshot(df), "key", "value")
    assert snap == rows_of(log.table_snapshot(once), "key", "value")
    # The tombstone deletes sku1; sku2 written again after its tombstone is back.
    assert snap == [("sku2", "price-22"), ("sku3", "price-32")]
    # The null-key record passes through compaction.
    assert (9,) in rows_of(once, "offset")


def txn_log(spark):
    # ok-1..ok-5, COMMIT, bad-1..bad-5, ABORT from producer 7 in one partition.
    rows = [("orders", 0, i, float(i), "k", f"ok-{i + 1}", 7) for i in range(5)]
    rows.append(("orders", 0, 5, 5.0, None, None, 7, "COMMIT"))
    rows += [("orders", 0, 6 + i, 6.0 + i, "k", f"bad-{i + 1}", 7) for i in range(5)]
    rows.append(("orders", 0, 11, 11.0, None, None, 7, "ABORT"))
    return rows


def test_transactions_golden(spark):
    df = log_rows(spark, txn_log(spark)).drop("topic", "headers")
    assert [r.value for r in log.read_committed(df).orderBy("offset").collect()] == [f"ok-{i}" for i in range(1, 6)]
    assert log.read_committed(df, "read_uncommitted").count() == 10
    ext = log.end_offsets(df.withColumn("topic", F.lit("orders"))).first()
    assert (ext.start_offset, ext.end_offset, ext.records) == (0, 12, 12)


def test_open_transaction_blocks_later_commits(spark):
    rows = txn_log(spark) + [("orders", 0, 12, 12.0, "k", "open-1", 8), ("orders", 0, 13, 13.0, "k", "plain", None),
                             ("orders", 0, 14, 14.0, "k", "later-1", 9), ("orders", 0, 15, 15.0, None, None, 9, "COMMIT")]
    df = log_rows(spark, rows).drop("topic", "headers")
    assert [r.value for r in log.read_committed(df).orderBy("offset").collect()] == [f"ok-{i}" for i in range(1, 6)]
    lso = log.last_stable_offsets(df).first()
    assert (lso.end_offset, lso.last_stable_offset, lso.open_transactions, lso.hidden) == (16, 12, 1, 3)
    summary = rows_of(log.transaction_summary(df), "producer_id", "outcome", "records", "marker_offset")
    assert summary == [(7, "ABORT", 5, 11), (7, "COMMIT", 5, 5), (8, "OPEN", 1, None), (9, "COMMIT", 1, 15)]


def test_keyed_layout_golden(spark):
    # scale-A and bp-B, four interleaved readings each, over 3 partitions.
    rows = []
    for i in range(4):
        rows.append(("device-event", 0, 2 * i, float(2 * i), "scale-A", f"a{i}"))
        rows.append(("device-event", 0, 2 * i + 1, float(2 * i + 1), "bp-B", f"b{i}"))
    df = log_rows(spark, rows).drop("topic", "headers", "producer_id", "marker")
    got = rows_of(log.keyed_layout(df, 3), "partition", "offset", "key", "value")
    assert got == [(1, i, "bp-B", f"b{i}") for i in range(4)] + [(2, i, "scale-A", f"a{i}") for i in range(4)]


def test_round_robin_and_sequence(spark):
    rows = [("text-lines", p, o, float(o), None, f"{p}-{o}") for p in (0, 1) for o in (3, 5, 9)]
    df = log_rows(spark, rows).drop("topic", "headers", "producer_id", "marker")
    got = rows_of(log.round_robin_layout(df, 3), "seq", "partition", "offset", "value")
    assert got == [(0, 0, 0, "0-3"), (1, 1, 0, "0-5"), (2, 2, 0, "0-9"), (3, 0, 1, "1-3"), (4, 1, 1, "1-5"),
                   (5, 2, 1, "1-9")]


def test_retention(spark):
    rows = [("user-events", 0, i, i * 86400.0, "u", "x" * 10) for i in range(6)]
    df = log_rows(spark, rows).drop("topic", "headers", "producer_id", "marker")
    assert [r.offset for r in log.retention_filter(df, max_age_s=3 * 86400, max_bytes=None).collect()] == [2, 3, 4, 5]
    assert sorted(r.offset for r in log.retention_filter(df, max_age_s=10 * 86400, max_bytes=25).collect()) == [4, 5]


def test_topic_scan_dedups_and_keeps_nulls(spark):
    rows = [("user-events", 0, 0, 0.0, "", "v"), ("user-events", 0, 0, 0.0, "", "v"), ("global-events", 0, 0, 1.0,
                                                                                      None, None),
            ("User-Events", 0, 1, 1.0, "k", "v")]
    df = log_rows(spark, rows)
    got = rows_of(topic_scan(df, ["user-events", "global-events"]), "topic", "key", "value")
    assert sorted(got, key=repr) == sorted([("global-events", None, None), ("user-events", "", "v")], key=repr)
    assert topic_scan(df, ["user-events"], "latest").count() == 0
    assert distinct_records(df).count() == 3


def test_topic_dispatch_rejects_unknown_topic(spark):
    df = log_rows(spark, [("user-events", 0, 0, 0.0, None, "v"), ("other", 0, 0, 0.0, "k", "v")])
    fmt = {"user-events": "key: {key} value: {value}"}
    ok = log.topic_dispatch(df.where("topic = 'user-events'"), fmt).first()
    assert ok.line == "key: null value: v"
    import pytest
    with pytest.raises(Exception):
        log.topic_dispatch(df, fmt).collect()


def test_tombstone_grace_period(spark):
    rows = prices(spark) + [("prices", 0, 8, 8.0, "sku1", None), ("prices", 0, 9, 100.0, "sku2", None)]
    df = log_rows(spark, rows).drop("topic", "headers", "producer_id", "marker")
    kept = rows_of(log.compact(df, tombstone_grace_s=50), "offset")
    assert kept == [(7,), (9,)]
    assert rows_of(log.compact(df), "offset") == [(7,), (8,), (9,)]
