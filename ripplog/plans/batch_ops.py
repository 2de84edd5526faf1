"""Batch jobs for consumer progress, delivery audits and device liveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delivery, liveness, log, progress
from ..session import fresh_dir, materialize, use_utc
from ..sources.log import distinct_records, read_table, topic_records

# The point in time the replay plans reset to.
RESET_AT = "2026-03-04T00:00:00Z"
RESET_STRATEGIES = ["shift+1", "shift-100", "earliest", "latest", "datetime"]


def _reset_at():
    return F.to_timestamp(F.lit(RESET_AT), "yyyy-MM-dd'T'HH:mm:ssX")


def _commits(spark, root):
    use_utc(spark)
    return read_table(spark, root, "consumer_commits")


def _log_positions(spark, root, cols=("timestamp",)):
    return distinct_records(read_table(spark, root, "topic_records"), None, list(cols))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lag of every consumer group partition against the log end."""
    commits = _commits(spark, root)
    return progress.consumer_lag(commits, log.end_offsets(_log_positions(spark, root, ())))


def group_total_lag(spark: SparkSession, root: str) -> DataFrame:
    """Total and largest lag per group and topic, with never-committed partitions."""
    return progress.group_total_lag(consumer_lag(spark, root))


def resume_from_commit(spark: SparkSession, root: str) -> DataFrame:
    """Records each group's restarted consumer would receive (reset earliest)."""
    commits = _commits(spark, root)
    return progress.resume_from_commit(commits, _log_positions(spark, root, ()), "earliest")


def offset_reset(spark: SparkSession, root: str) -> DataFrame:
    """Reset plans for every group partition under five strategies."""
    commits = _commits(spark, root)
    return progress.offset_reset(commits, read_table(spark, root, "topic_records"), RESET_STRATEGIES, _reset_at())


def replay_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Records each group would reprocess after a reset to the replay point."""
    commits = _commits(spark, root)
    # The record positions are counted against several boundaries: de-duplicate them once.
    return progress.replay_backlog(commits, materialize(_log_positions(spark, root)), _reset_at())


def consumer_lag_history(spark: SparkSession, root: str) -> DataFrame:
    """Lag of every group partition at each of its commits."""
    commits = _commits(spark, root)
    # The extents and both branches of the running maximum read the positions: de-duplicate them once.
    return progress.consumer_lag_history(commits, materialize(_log_positions(spark, root)))


def lag_alert(spark: SparkSession, root: str) -> DataFrame:
    """Lag samples above 1000, or rising for 30 minutes."""
    return progress.lag_alert(materialize(consumer_lag_history(spark, root)), 1000, 1800)


def unread_retention_loss(spark: SparkSession, root: str) -> DataFrame:
    """Records that three-day retention deletes before a consumer group has read them."""
    commits = _commits(spark, root)
    return progress.unread_retention_loss(commits, materialize(_log_positions(spark, root, ("timestamp", "marker"))))


def _device_events(spark, root):
    use_utc(spark)
    return topic_records(spark, root, "device-event", ["timestamp", "value"]).drop("topic")


def dead_letter_split(spark: SparkSession, root: str) -> DataFrame:
    """device-event records routed to good or device-event-dlq with a reason.

    Both outputs are written to one topic folder, partitioned by target topic;
    dead letters keep their source topic, partition, offset and reason.
    """
    recs = _device_events(spark, root).drop("timestamp")
    routed = delivery.dead_letter_split(recs, delivery.observation_reason(F.col("value")), "device-event")
    folder = fresh_dir(spark, "device-event-routed")
    (routed.withColumn("source_topic", F.lit("device-event"))
     .write.partitionBy("target_topic").parquet(folder))
    return spark.read.parquet(folder).select("partition", "offset", "route", "target_topic", "reason", "value")


def poison_pill_split(spark: SparkSession, root: str) -> DataFrame:
    """payments records routed to processed or payments-dlq with a reason."""
    use_utc(spark)
    recs = topic_records(spark, root, "payments", ["value"]).drop("topic")
    return delivery.dead_letter_split(recs, delivery.payment_reason(F.col("value")), "payments", "processed") \
        .select("partition", "offset", "route", "reason", "value")


def payment_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Payments per account, day and currency, each charged once.

    Unreadable payments are set aside under payments-dlq, with their source position and reason.
    """
    use_utc(spark)
    recs = topic_records(spark, root, "payments", ["timestamp", "key", "value"]).drop("topic")
    routed = delivery.dead_letter_split(recs, delivery.payment_reason(F.col("value")), "payments", "processed")
    folder = fresh_dir(spark, "payments-routed")
    routed.withColumn("source_topic", F.lit("payments")).write.partitionBy("target_topic").parquet(folder)
    return delivery.payment_settlement(spark.read.parquet(folder).where(F.col("target_topic") == "payments"))


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per topic and reason for device-event and payments."""
    use_utc(spark)
    dev = _device_events(spark, root)
    dev_dl = delivery.dead_letter_split(dev, delivery.observation_reason(F.col("value")), "device-event")
    pay = topic_records(spark, root, "payments", ["timestamp", "value"]).drop("topic")
    pay_dl = delivery.dead_letter_split(pay, delivery.payment_reason(F.col("value")), "payments", "processed")
    both = (dev_dl.where(F.col("route") == "dlq").select(F.lit("device-event").alias("topic"), "reason", "timestamp")
            .unionByName(pay_dl.where(F.col("route") == "dlq").select(F.lit("payments").alias("topic"), "reason",
                                                                       "timestamp")))
    return delivery.dead_letter_summary(both)


def send_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per producer run: sent, acknowledged, unconfirmed, failed, stored and lost sends."""
    use_utc(spark)
    receipts = read_table(spark, root, "send_receipts")
    # The receipts name only a handful of topics; reading just those keeps the log scan pruned.
    topics = [r[0] for r in receipts.select("topic").distinct().collect()]
    stored = distinct_records(read_table(spark, root, "topic_records"), topics, ["key", "value"])
    return delivery.send_reconcile(receipts, stored)


def _deliveries(spark, root):
    use_utc(spark)
    return read_table(spark, root, "consumer_deliveries")


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Message ids delivered more than once."""
    return delivery.duplicate_report(_deliveries(spark, root))


def redelivery_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per run, messages both workers handled."""
    return delivery.redelivery_overlap(_deliveries(spark, root))


def idempotent_consume(spark: SparkSession, root: str) -> DataFrame:
    """PROCESS or SKIP for every delivery, with an empty ledger."""
    return delivery.idempotent_consume(_deliveries(spark, root), None)


def delivery_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Throughput and latency percentiles per producer run."""
    use_utc(spark)
    return delivery.delivery_latency_report(read_table(spark, root, "send_receipts"))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95, p99 acknowledgement latency per run."""
    use_utc(spark)
    return delivery.approx_latency_percentiles(read_table(spark, root, "send_receipts"))


def delivery_guarantee_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exactly-once, at-least-once or at-most-once per consumer run."""
    d = _deliveries(spark, root)
    topics = [r[0] for r in d.select("topic").distinct().collect()]
    recs = distinct_records(read_table(spark, root, "topic_records"), topics, ["marker"])
    return delivery.delivery_guarantee_audit(d, recs)


def producer_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Payments stored more than once after producer retries."""
    use_utc(spark)
    return delivery.producer_retry_duplicates(topic_records(spark, root, "payments", ["value"]))


def _beats(spark, root):
    use_utc(spark)
    # Distinct (device, time) beats feed the next-beat scan; compute them once.
    return materialize(liveness.heartbeats(topic_records(spark, root, "device-heartbeat", ["timestamp", "key"])))


def device_status(spark: SparkSession, root: str) -> DataFrame:
    """Last heartbeat and ONLINE/OFFLINE of every device (timeout 20 s)."""
    return liveness.device_status(_beats(spark, root), 20)


def heartbeat_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Outages (20 s timeout, 5 s checks) and recoveries of every device."""
    return liveness.heartbeat_events(_beats(spark, root), 20, 5, style="alerts")


def heartbeat_presence(spark: SparkSession, root: str) -> DataFrame:
    """First-beat announcements, outages after 60 s and recoveries."""
    return liveness.heartbeat_events(_beats(spark, root), 60, 5, announce_first=True, style="presence")


def heartbeat_escalation(spark: SparkSession, root: str) -> DataFrame:
    """Warnings after 2 h, failures after 3 h of silence, and back-online events."""
    return liveness.heartbeat_escalation(_beats(spark, root))


def device_outage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device: beats, warnings, failures and the longest gap."""
    return liveness.device_outage_summary(_beats(spark, root))


def approx_active_devices_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct heartbeat devices per UTC day."""
    use_utc(spark)
    recs = read_table(spark, root, "topic_records").where(F.col("topic") == "device-heartbeat")
    return liveness.approx_active_devices_daily(recs.select("timestamp", "key"))
