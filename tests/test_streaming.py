"""Streaming jobs fed in several micro-batches, stopped and restarted, equal their batch results."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ripplog.operators import liveness, log, text
from ripplog.sources.log import distinct_records, read_table
from ripplog.sources.schemas import TOPIC_RECORDS
from ripplog.streaming import counts, publish
from ripplog.streaming.monitors import MonitorRules, monitor_state, run_monitor
from ripplog.streaming.source import landed_log, latest_per_key, table_stream


def _pieces(df, order_col, n):
    """Split rows into n parts by ranges of ``order_col`` (as a log is read, in order)."""
    lo, hi = df.select(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) / n if not hasattr(hi, "timestamp") else (hi - lo) / n
    return [df.where((F.col(order_col) >= F.lit(lo + step * i)) &
                     ((F.col(order_col) < F.lit(lo + step * (i + 1))) if i < n - 1 else F.lit(True)))
            for i in range(n)]


def _work():
    return tempfile.mkdtemp(prefix="ripplog-stream-test-")


def test_word_count_stream_with_restart(spark, sf001):
    log_df = read_table(spark, sf001, "topic_records").where("topic = 'text-lines'")
    work = _work()
    parts = _pieces(log_df, "offset", 3)
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(f"{work}/in")
        stream = table_stream(spark, f"{work}/in", TOPIC_RECORDS, max_files_per_trigger=1)
        counts.word_count_stream(stream, f"{work}/counts", f"{work}/ckpt")
    got = latest_per_key(spark, f"{work}/counts", "key").select(F.col("key").alias("word"),
                                                                F.col("value").cast("bigint").alias("count"))
    want = text.word_count(text.tokenize(distinct_records(log_df, None, ["value"]).drop("topic")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_heartbeat_monitor_restart_remembers_devices(spark, sf001):
    log_df = read_table(spark, sf001, "topic_records").where("topic = 'device-heartbeat'")
    work = _work()
    rules = MonitorRules(20, 5)
    for part in _pieces(log_df, "timestamp", 3):
        part.write.mode("append").parquet(f"{work}/in")
        stream = table_stream(spark, f"{work}/in", TOPIC_RECORDS)
        beats = stream.select(F.col("key").alias("device"), F.col("timestamp").alias("ts"))
        run_monitor(beats, rules, f"{work}/status", f"{work}/ckpt")
    got = spark.read.parquet(f"{work}/status")
    want = liveness.heartbeat_events(liveness.heartbeats(log_df), 20, 5)
    assert sorted(got.collect()) == sorted(want.collect())
    state = monitor_state(spark, f"{work}/ckpt")
    assert state.count() == liveness.heartbeats(log_df).select("device").distinct().count()


def test_committed_records_published_in_pieces(spark, sf001, monkeypatch):
    """A failure before a batch is listed leaves nothing of it visible, and its repetition adds no row twice."""
    log_df = read_table(spark, sf001, "topic_records").where("topic = 'orders'")
    work = _work()
    list_batch = publish.list_batch

    def fail(*args):
        raise RuntimeError("stopped before the batch is listed")

    def run():
        stream = table_stream(spark, f"{work}/in", TOPIC_RECORDS)
        publish.publish_committed(stream, f"{work}/out", f"{work}/ckpt")

    def published():
        return sorted(publish.published_rows(spark, f"{work}/out", publish.ORDERS).select("partition", "offset", "key", "value").collect())

    for i, part in enumerate(_pieces(log_df, "offset", 3)):
        part.write.mode("append").parquet(f"{work}/in")
        if i == 1:
            before = published()
            monkeypatch.setattr(publish, "list_batch", fail)
            with pytest.raises(StreamingQueryException):
                run()
            assert published() == before
            monkeypatch.setattr(publish, "list_batch", list_batch)
        run()
    recs = distinct_records(log_df, None, ["key", "value", "producer_id", "marker"]).drop("topic")
    want = log.read_committed(recs).select("partition", "offset", "key", "value")
    assert published() == sorted(want.collect())


def test_late_record_of_a_decided_transaction(spark):
    work = _work()
    rows = [  # offset, producer, marker
        [(1, 7, None), (2, 7, "COMMIT"), (3, 8, None), (4, None, None)],
        [(0, 7, None), (1, 7, None)],
        [(5, 8, "ABORT")],
    ]
    seen = []
    for piece in rows:
        values = [("orders", 0, o, "2026-03-01 00:00:00", f"k{o}", "v", p, m) for o, p, m in piece]
        df = spark.createDataFrame(values, "topic string, partition int, offset long, t string, key string, value string, producer_id long, marker string")
        df = df.withColumn("timestamp", F.to_timestamp("t"))
        df.select([F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in TOPIC_RECORDS]).write.mode("append").parquet(f"{work}/in")
        publish.publish_committed(table_stream(spark, f"{work}/in", TOPIC_RECORDS), f"{work}/out", f"{work}/ckpt")
        seen.append(sorted(r.offset for r in publish.published_rows(spark, f"{work}/out", publish.ORDERS).collect()))
    assert seen == [[1], [0, 1], [0, 1, 4]]


def test_closed_transactions_leave_one_marker_for_each_change_of_outcome(spark):
    """What waits does not grow with committed transactions, and late records still find their outcome."""
    work = _work()
    pieces = [[(1, None), (2, "COMMIT"), (4, "COMMIT")], [(5, None), (6, "COMMIT"), (9, "ABORT")], [(3, None), (8, None), (10, None), (12, "COMMIT")]]
    waiting = []
    for piece in pieces:
        values = [("orders", 0, offset, f"k{offset}", 7, marker) for offset, marker in piece]
        df = spark.createDataFrame(values, "topic string, partition int, offset long, key string, producer_id long, marker string")
        df.select([F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TOPIC_RECORDS]).write.mode("append").parquet(f"{work}/in")
        publish.publish_committed(table_stream(spark, f"{work}/in", TOPIC_RECORDS), f"{work}/out", f"{work}/ckpt")
        rows = publish.latest_version(spark, f"{work}/out", publish.ORDERS, part="waiting").collect()
        waiting.append(sorted(r.offset for r in rows))
    assert waiting == [[4], [6, 9], [6, 9, 12]]
    published = publish.published_rows(spark, f"{work}/out", publish.ORDERS).collect()
    assert sorted(r.offset for r in published) == [1, 3, 5, 10]


def test_device_status_after_each_piece(spark):
    """A device without new beats goes offline as time passes, and back online with its next beat."""
    work = _work()
    seen = []
    for piece in ([("a", 0), ("b", 5), (None, 9)], [("b", 30)], [("a", 45), ("a", 40)]):
        df = spark.createDataFrame(piece, "device string, s long")
        df.select("device", F.timestamp_seconds("s").alias("ts")).write.mode("append").parquet(f"{work}/in")
        beats = spark.readStream.schema("device string, ts timestamp").parquet(f"{work}/in")
        publish.publish_device_status(beats, f"{work}/status", f"{work}/ckpt")
        table = publish.latest_version(spark, f"{work}/status", publish.STATUS)
        seen.append(sorted((r.device, r.age_s, r.status) for r in table.collect()))
    assert seen == [[("a", 5, "ONLINE"), ("b", 0, "ONLINE")], [("a", 30, "OFFLINE"), ("b", 0, "ONLINE")],
                    [("a", 0, "ONLINE"), ("b", 15, "ONLINE")]]


def test_landed_heartbeats_in_offset_order(spark, sf001):
    """Outages are the same whether the log lands at once or in pieces, late beats included."""
    log = read_table(spark, sf001, "topic_records").where(F.col("topic") == "device-heartbeat")
    whole = liveness.heartbeat_events(liveness.heartbeats(log.select("timestamp", "key")), 20, 5, style="alerts")
    work = _work()
    offsets = log.stat.approxQuantile("offset", [1 / 3, 2 / 3], 0.01)
    low = -1
    for i, high in enumerate([*offsets, float("inf")]):
        log.where((F.col("offset") > low) & (F.col("offset") <= high)).write.mode("append").parquet(f"{work}/in")
        stream = table_stream(spark, f"{work}/in", TOPIC_RECORDS)
        landed = landed_log(stream, f"{work}/log", f"{work}/ckpt")
        low = high
    pieces = liveness.heartbeat_events(liveness.heartbeats(landed.select("timestamp", "key")), 20, 5, style="alerts")
    assert sorted(map(tuple, pieces.collect())) == sorted(map(tuple, whole.collect()))
