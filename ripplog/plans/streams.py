"""Streaming jobs run to completion over the log folder, returning what they published.

Each run gets fresh folders for its checkpoint and outputs under the shared
checkpoint root, processes all available input (``availableNow``) and returns
the final state of its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import patients as pt
from ..operators.delivery import observation_reason, payment_reason
from ..operators.log import end_offsets
from ..operators.patients import observation_parse
from ..session import fresh_dir, materialize, use_utc
from ..sources.log import distinct_records, read_table
from ..sources.schemas import CONSUMER_COMMITS, CONSUMER_DELIVERIES, TOPIC_RECORDS
from ..streaming import counts, restated, silences
from ..streaming import patients as live
from ..streaming.archive import archive_log, read_archive
from ..streaming.jobs import (
    first_per_key, lag_table, latest_row_upserts, observation_stream, payment_ids, route_stream, snapshot_of,
)
from ..streaming.publish import ORDERS, STATUS, latest_version, publish_committed, publish_device_status, published_rows
from ..streaming.source import landed_log, latest_per_key, log_stream, table_stream

LOG = "topic_records"


def word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running word counts of the text-lines topic, read back from the counts topic."""
    use_utc(spark)
    work = fresh_dir(spark, "word-count-stream")
    counts.word_count_stream(log_stream(spark, root, ["text-lines"], LOG), f"{work}/counts", f"{work}/checkpoint")
    return latest_per_key(spark, f"{work}/counts", "key").select(
        F.col("key").alias("word"), F.col("value").cast("bigint").alias("count"))


def parking_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running parked-observation counts per vehicle@cell, read back from the counts topic."""
    use_utc(spark)
    work = fresh_dir(spark, "parking-count-stream")
    counts.parking_count_stream(log_stream(spark, root, ["gps-fixes"], LOG), f"{work}/counts",
                                f"{work}/checkpoint")
    return latest_per_key(spark, f"{work}/counts", "key").select(
        F.col("key").alias("location_key"), F.col("value").cast("bigint").alias("count"))


def _landed(spark: SparkSession, root: str, topics: list[str], name: str) -> DataFrame:
    use_utc(spark)
    work = fresh_dir(spark, name)
    return landed_log(log_stream(spark, root, topics, LOG), f"{work}/log", f"{work}/checkpoint")


def _watched(spark: SparkSession, root: str, watch: silences.Watch, name: str) -> DataFrame:
    use_utc(spark)
    work = fresh_dir(spark, name)
    log = log_stream(spark, root, ["device-heartbeat"], LOG)
    silences.watch_devices(log.select(F.col("key").alias("device"), F.col("timestamp").alias("ts")), watch, work, f"{work}/checkpoint")
    return silences.status_events(spark, work)


def heartbeat_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """OFFLINE/ONLINE alerts (20 s timeout, 5 s checks) published to the device-status topic as heartbeats arrive."""
    return _watched(spark, root, silences.timeout_watch(20, 5), "heartbeat-monitor")


def device_presence_stream(spark: SparkSession, root: str) -> DataFrame:
    """Presence on the device-status topic: first beat, offline after 60 s (5 s checks), back online."""
    return _watched(spark, root, silences.timeout_watch(60, 5, "presence", announce_first=True), "device-presence")


def device_escalation_stream(spark: SparkSession, root: str) -> DataFrame:
    """Escalation on the device-status topic: warning after 2 h, failure after 3 h of silence, back online."""
    return _watched(spark, root, silences.tier_watch(), "device-escalation").drop("message")


def _routed(spark, root, topic, reason, good_topic, name):
    use_utc(spark)
    work = fresh_dir(spark, name)
    route_stream(log_stream(spark, root, [topic], LOG), reason, topic, good_topic, f"{work}/topics",
                 f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/topics")


def poison_pill_consumer(spark: SparkSession, root: str) -> DataFrame:
    """Streaming payments consumer: readable payments pass on, the rest go to payments-dlq."""
    out = _routed(spark, root, "payments", payment_reason(F.col("value")), "payments-processed", "poison-pill")
    return out.select("partition", "offset",
                      F.when(F.col("topic") == "payments-dlq", "dlq").otherwise("processed").alias("route"),
                      "reason", "value")


def stream_dead_letter_split(spark: SparkSession, root: str) -> DataFrame:
    """Streaming split of device events into readable records and device-event-dlq."""
    out = _routed(spark, root, "device-event", observation_reason(F.col("value")), "device-event", "dead-letters")
    return out.select("partition", "offset",
                      F.when(F.col("topic") == "device-event-dlq", "dlq").otherwise("good").alias("route"),
                      F.col("topic").alias("target_topic"), "reason", "value")


def stream_observation_parse(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ingest of device events into a typed observations table (with a quarantine)."""
    use_utc(spark)
    work = fresh_dir(spark, "observations")
    observation_stream(log_stream(spark, root, ["device-event"], LOG), f"{work}/tables", f"{work}/checkpoint")
    return (spark.read.parquet(f"{work}/tables").where(F.col("table") == "observations")
            .select("partition", "offset", "device_id", "observed_at", "type", "weight_kg", "pulse", "systolic",
                    "diastolic"))


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Streaming de-duplication of payments by payment id, keeping the first record of each."""
    use_utc(spark)
    work = fresh_dir(spark, "payment-dedup")
    recs = payment_ids(log_stream(spark, root, ["payments"], LOG))
    first_per_key(recs, "payment_id", ["timestamp", "partition", "offset"], [], f"{work}/table", f"{work}/checkpoint")
    return latest_per_key(spark, f"{work}/table", "payment_id").select("payment_id", "partition", "offset")


def idempotent_consumer_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming consumer processing each order message id once, from its first delivery."""
    use_utc(spark)
    work = fresh_dir(spark, "idempotent-consumer")
    d = table_stream(spark, root, CONSUMER_DELIVERIES, "consumer_deliveries").where(
        F.col("message_id").isNotNull())
    first_per_key(d, "message_id", ["arrived_at", "run", "worker", "partition", "offset"], ["topic"],
                  f"{work}/processed", f"{work}/checkpoint")
    return latest_per_key(spark, f"{work}/processed", "message_id").select(
        "message_id", "topic", "partition", "offset", F.col("arrived_at").alias("first_arrived_at"))


def snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The prices snapshot table maintained from its changelog stream."""
    use_utc(spark)
    work = fresh_dir(spark, "prices-snapshot")
    latest_row_upserts(log_stream(spark, root, ["prices"], LOG), f"{work}/table", f"{work}/checkpoint")
    return snapshot_of(spark, f"{work}/table")


def stream_device_status(spark: SparkSession, root: str) -> DataFrame:
    """Device status table kept current from the heartbeat stream, evaluated at the latest beat."""
    use_utc(spark)
    work = fresh_dir(spark, "device-status")
    log = log_stream(spark, root, ["device-heartbeat"], LOG)
    beats = log.select(F.col("key").alias("device"), F.col("timestamp").alias("ts"))
    publish_device_status(beats, f"{work}/status", f"{work}/checkpoint")
    return latest_version(spark, f"{work}/status", STATUS)


def stream_lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Consumer lag per group partition kept current from the commit stream."""
    use_utc(spark)
    work = fresh_dir(spark, "lag-monitor")
    # Read in every micro-batch, so computed once.
    extents = materialize(end_offsets(distinct_records(read_table(spark, root, "topic_records"), None, [])))
    commits = table_stream(spark, root, CONSUMER_COMMITS, "consumer_commits")
    lag_table(commits, extents, f"{work}/lag", f"{work}/alerts", f"{work}/checkpoint")
    table = spark.read.parquet(f"{work}/lag")
    last = table.groupBy("group", "topic", "partition").agg(
        F.max(F.struct("batch_id", "current_offset", "end_offset", "lag")).alias("_r"))
    return last.select("group", "topic", "partition", "_r.current_offset", "_r.end_offset", "_r.lag")


def _committed_orders(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    work = fresh_dir(spark, name)
    publish_committed(log_stream(spark, root, ["orders"], LOG), f"{work}/orders-committed", f"{work}/checkpoint")
    return published_rows(spark, f"{work}/orders-committed", ORDERS)


def stream_read_committed(spark: SparkSession, root: str) -> DataFrame:
    """Order records as a read-committed consumer gets them: released once their commit has arrived."""
    return _committed_orders(spark, root, "read-committed").select("partition", "offset", "key", "value")


def transactional_publish(spark: SparkSession, root: str) -> DataFrame:
    """Committed order records copied to an output folder, each micro-batch atomically."""
    return _committed_orders(spark, root, "transactional-publish").select("partition", "offset", "timestamp", "key", "value")


def enrich_landed(log: DataFrame, patients_table: DataFrame) -> DataFrame:
    """Readings of a landed log with the patient who had the device, from installs in the same log."""
    values = log.select("topic", "partition", "offset", "value")
    installs = pt.install_events(values.where(F.col("topic") == "device-installation").drop("topic"))
    readings = observation_parse(values.where(F.col("topic") == "device-event").drop("topic"))
    return materialize(pt.patient_enrich(readings, materialize(pt.install_intervals(installs)), patients_table))


def stream_patient_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Readings landed so far, enriched with patient and hospital from the installs landed so far."""
    log = _landed(spark, root, ["device-event", "device-installation"], "patient-enrich")
    return enrich_landed(log, read_table(spark, root, "patients")).select(
        "partition", "offset", "device_id", "observed_at", "patient_id", "hospital_id")


def patient_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """Normal-to-high blood-pressure alarms, published with changed vitals as readings and installs arrive."""
    use_utc(spark)
    work = fresh_dir(spark, "patient-monitor")
    log = log_stream(spark, root, ["device-event", "device-installation"], LOG)
    live.watch_patients(log, read_table(spark, root, "patients"), work, f"{work}/checkpoint")
    return live.published_alarms(spark, work).select("patient_id", "device_id", "observed_at", "systolic", "diastolic")


def patient_monitor_stream_installs(spark: SparkSession, root: str) -> DataFrame:
    """Readings with patient and hospital, corrected while installs arrive in the same stream."""
    use_utc(spark)
    work = fresh_dir(spark, "patient-installs")
    log = log_stream(spark, root, ["device-event", "device-installation"], LOG)
    restated.enrich_readings(log, read_table(spark, root, "patients"), f"{work}/readings", f"{work}/checkpoint")
    return restated.latest_results(spark, f"{work}/readings", ["partition", "offset"]).select(
        "partition", "offset", "device_id", "observed_at", "patient_id", "hospital_id")


def stream_lag_alert(spark: SparkSession, root: str) -> DataFrame:
    """Lag above 1,000 records, or rising for 30 minutes, raised while commits arrive."""
    use_utc(spark)
    work = fresh_dir(spark, "lag-alerts")
    positions = materialize(distinct_records(read_table(spark, root, "topic_records"), None, ["timestamp"]))
    commits = table_stream(spark, root, CONSUMER_COMMITS, "consumer_commits")
    restated.raise_lag_alerts(commits, positions, f"{work}/alerts", f"{work}/checkpoint")
    return restated.latest_results(spark, f"{work}/alerts", ["group", "topic", "partition"]).select(
        "group", "topic", "partition", "sampled_at", "lag", "above", "rising")


def log_archive(spark: SparkSession, root: str) -> DataFrame:
    """The whole log, archived by topic and day as it arrives."""
    use_utc(spark)
    work = fresh_dir(spark, "log-archive")
    archive_log(table_stream(spark, root, TOPIC_RECORDS, LOG), f"{work}/archive", f"{work}/checkpoint")
    return read_archive(spark, f"{work}/archive").select("day", *TOPIC_RECORDS.fieldNames())
