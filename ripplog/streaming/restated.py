"""Stream results that later records can correct.

Each micro-batch stores its input, works out anew what that input can change, and writes these rows as
``results/batch_id=N``. Of each key the latest batch counts; a row without a result takes the key's earlier
one back. Readers thus see results as soon as records arrive, and the final rows don't depend on their order.
Input and results live in tables, so a restarted stream goes on where it stopped. A table belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import patients as pt
from ..operators import progress
from ..session import materialize
from .source import run_available

READINGS = "partition int, offset bigint, device_id string, observed_at timestamp"
INSTALLS = "partition int, offset bigint, event string, device_id string, patient_id bigint, at timestamp"
SAMPLES = "group string, topic string, partition int, committed_at timestamp, committed_offset bigint"


def store(rows: DataFrame, table: str, batch_id: int, schema: str) -> DataFrame:
    """Write a micro-batch's rows and return those of all batches up to it, with their ``batch_id``."""
    rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    stored = rows.sparkSession.read.schema(f"{schema}, batch_id bigint").parquet(table)
    return stored.where(F.col("batch_id") <= batch_id)


def latest_results(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The rows that the latest batch gave for each key. ``found`` is false where it took a result back."""
    rows = spark.read.parquet(f"{table}/results")
    last = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*keys, "batch_id"], "left_semi").where("found").drop("found", "batch_id")


def enrich_readings(records: DataFrame, patients: DataFrame, table: str, checkpoint: str) -> None:
    """Give each reading its patient and hospital while installs arrive in the same stream.

    A micro-batch maps its own readings and, for devices whose installs it brings, all stored ones.
    ``latest_results`` reads the outcome by partition and offset.
    """

    def enrich(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch.select("topic", "partition", "offset", "value"))
        arrived = materialize(pt.install_events(rows.where(F.col("topic") == "device-installation")))
        installs = store(arrived, f"{table}/installs", batch_id, INSTALLS)
        parsed = pt.observation_parse(rows.where(F.col("topic") == "device-event"))
        readings = store(parsed.select("partition", "offset", "device_id", "observed_at"), f"{table}/readings", batch_id, READINGS)
        changed = arrived.select("device_id", F.lit(True).alias("changed")).distinct()
        touched = readings.join(changed, "device_id", "left").where(F.col("changed") | (F.col("batch_id") == batch_id))
        touched = materialize(touched.drop("changed", "batch_id").distinct())
        governing = installs.drop("batch_id").distinct().join(touched.select("device_id"), "device_id", "left_semi")
        intervals = materialize(pt.install_intervals(materialize(governing)))
        mapped = pt.patient_enrich(touched, intervals, patients).select("partition", "offset", "patient_id", "hospital_id")
        results = touched.join(mapped, ["partition", "offset"], "left").withColumn("found", F.col("patient_id").isNotNull())
        results.write.mode("overwrite").parquet(f"{table}/results/batch_id={batch_id}")

    run_available(records.writeStream.foreachBatch(enrich), checkpoint)


def raise_lag_alerts(commits: DataFrame, positions: DataFrame, table: str, checkpoint: str,
                     max_lag: int = 1000, rising_for_s: int = 1800) -> None:
    """Raise an alert for each commit whose lag is above ``max_lag`` or has risen for ``rising_for_s`` seconds.

    A commit that arrives late can start or end a run of rising lag, so a micro-batch judges all samples
    of the group partitions it brings. ``positions`` are the log's records (topic, partition, offset,
    timestamp). ``latest_results`` reads the alerts by group, topic and partition.
    """
    keys = progress.GTP

    def judge(batch: DataFrame, batch_id: int) -> None:
        arrived = materialize(batch.select(*keys, "committed_at", "committed_offset").where(F.col("committed_offset").isNotNull()).distinct())
        touched = arrived.select(*keys).distinct()
        stored = store(arrived, f"{table}/samples", batch_id, SAMPLES).drop("batch_id")
        samples = materialize(stored.join(touched, keys, "left_semi"))
        read = positions.join(F.broadcast(touched.select("topic", "partition").distinct()), ["topic", "partition"], "left_semi")
        lags = progress.consumer_lag_history(samples, read)
        alerts = progress.lag_alert(materialize(lags), max_lag, rising_for_s)
        results = touched.join(alerts, keys, "left").withColumn("found", F.col("sampled_at").isNotNull())
        results.write.mode("overwrite").parquet(f"{table}/results/batch_id={batch_id}")

    run_available(commits.writeStream.foreachBatch(judge), checkpoint)
