"""Batch jobs for patient monitoring: observations, enrichment, vitals, alarms and billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delivery, liveness, patterns
from ..operators import patients as pt
from ..session import fresh_dir, materialize, small_splits, spread, use_utc
from ..sources.log import read_table, topic_records


def _obs(spark, root):
    use_utc(spark)
    events = read_table(spark, root, "topic_records").where(F.col("topic") == "device-event")
    # Typed rows are narrower than their payloads, so copies are compared after parsing.
    return spread(pt.observation_parse(events.drop("timestamp")), "partition", "offset").distinct()


def _install_events(spark, root):
    use_utc(spark)
    return pt.install_events(topic_records(spark, root, "device-installation", ["value"]).drop("topic"))


def _intervals(spark, root):
    # One row per install interval: small, and read by every enrichment step.
    return materialize(pt.install_intervals(_install_events(spark, root)))


def _enriched(spark, root):
    # Enriched observations feed vitals, alarms and nurse routing; cut the lineage here.
    # The enriching scan reads the observations twice, so they are parsed before it.
    with small_splits(spark):
        readings = materialize(_obs(spark, root))
    return materialize(pt.patient_enrich(readings, _intervals(spark, root), read_table(spark, root, "patients")))


def observation_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed weight and blood-pressure observations."""
    return _obs(spark, root)


def patient_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Observations with the patient who had the device and that patient's hospital."""
    return _enriched(spark, root).select("partition", "offset", "device_id", "observed_at", "patient_id", "hospital_id")


def nurse_feed(spark: SparkSession, root: str) -> DataFrame:
    """Observations routed to every nurse assigned to the patient at the time."""
    return pt.nurse_feed(_enriched(spark, root), read_table(spark, root, "nurse_assignments"))


def monitored_time(spark: SparkSession, root: str) -> DataFrame:
    """Billing input: monitored seconds and devices per patient."""
    ev = _install_events(spark, root)
    return pt.monitored_time(_intervals(spark, root), pt.install_as_of(ev))


def hospital_monitored_time(spark: SparkSession, root: str) -> DataFrame:
    """Billing per hospital: monitored seconds, patients and devices."""
    ev = _install_events(spark, root)
    iv = _intervals(spark, root)
    return pt.hospital_monitored_time(pt.monitored_time(iv, pt.install_as_of(ev)), iv,
                                      read_table(spark, root, "patients"))


def installed_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices installed at the end of the installation log."""
    ev = _install_events(spark, root)
    return pt.installed_devices(_intervals(spark, root), pt.install_as_of(ev))


def patient_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's vitals picture, emitted whenever it changes."""
    return pt.patient_vitals(_enriched(spark, root))


def patient_latest_vitals(spark: SparkSession, root: str) -> DataFrame:
    """The latest vitals picture of every monitored patient."""
    return pt.patient_latest_vitals(pt.patient_vitals(_enriched(spark, root)))


def bp_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Blood-pressure alarms in edge and level mode."""
    return pt.bp_alarm(_enriched(spark, root), ("edge", "level"))


def nurse_alarm_feed(spark: SparkSession, root: str) -> DataFrame:
    """Edge alarms routed to every nurse assigned to the patient, published to a patient-alarm
    topic keyed by nurse; returns the published alarms."""
    alarms = pt.bp_alarm(_enriched(spark, root), ("edge",))
    feed = pt.nurse_alarm_feed(alarms, read_table(spark, root, "nurse_assignments"))
    folder = fresh_dir(spark, "patient-alarm")
    (feed.select(F.lit("patient-alarm").alias("topic"), F.col("nurse_id").cast("string").alias("key"), "*")
     .write.partitionBy("topic").parquet(folder))
    return spark.read.parquet(folder).select("nurse_id", "partition", "offset", "patient_id", "observed_at",
                                             "systolic", "diastolic")


def hospital_alarm_routing(spark: SparkSession, root: str) -> DataFrame:
    """Edge alarms and alarmed patients per hospital and day."""
    alarms = pt.bp_alarm(_enriched(spark, root), ("edge",))
    return pt.hospital_alarm_routing(alarms, read_table(spark, root, "patients"))


def vitals_pattern_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for patients whose vitals follow a risky pattern of the knowledge base."""
    return patterns.vitals_pattern_alerts(_enriched(spark, root), read_table(spark, root, "vitals_patterns"))


def device_failure_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Next-day failure risk of every device, from its heartbeat and unreadable-event history."""
    use_utc(spark)
    beats = liveness.heartbeats(topic_records(spark, root, "device-heartbeat", ["timestamp", "key"]))
    events = topic_records(spark, root, "device-event", ["timestamp", "key", "value"])
    dead = events.where(delivery.observation_reason(F.col("value")).isNotNull() & F.col("key").isNotNull())
    daily = materialize(patterns.device_daily_features(beats, dead))
    scores, _held_out = patterns.device_failure_prediction(daily)
    return scores


def nurse_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Every nurse's current patients with their latest vitals and alarms."""
    return pt.nurse_dashboard(_enriched(spark, root), read_table(spark, root, "nurse_assignments"), read_table(spark, root, "patients"))


def technician_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Installed devices that have been silent for more than two hours, with the patient to visit."""
    log = read_table(spark, root, "topic_records").where((F.col("topic") == "device-heartbeat") & F.col("key").isNotNull())
    beats = log.select(F.col("key").alias("device"), F.col("timestamp").alias("ts"))
    return liveness.technician_worklist(installed_devices(spark, root), beats, read_table(spark, root, "patients"))
