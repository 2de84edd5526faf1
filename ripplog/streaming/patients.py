"""The live patient monitor: changed vitals and blood-pressure alarms, published as readings and installs arrive.

State lies in tables beside the progress of the stream: installs and readings as they came, readings with their
patient (``mapped``, by day), and for each patient and day the last value of each vital and the last complete
blood-pressure reading (``days``). A day takes over from the days before it by these few values. A micro-batch thus
works out anew only the patients it touches, from the first day that it changes.

Results go to the topics ``patient-vitals`` and ``patient-alarm`` at the end of each micro-batch. Of one reading the
latest micro-batch counts, and a row without a result takes an earlier one back, so late readings and installs
correct what was published. The final rows don't depend on how the stream was cut or stopped. Unreadable records and
readings without a patient are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators import patients as pt
from ..operators.log import day_of
from ..session import materialize
from .restated import INSTALLS, latest_results, store
from .source import run_available

VITALS_TOPIC, ALARM_TOPIC = "patient-vitals", "patient-alarm"
READING = "partition int, offset bigint, device_id string, observed_at timestamp, type string, weight_kg double, pulse int, systolic int, diastolic int"
KEYS = ["partition", "offset"]
_COLUMNS = [field.split()[0] for field in READING.split(", ")]


def _last(value: str) -> Column:
    """The last non-null value, with its place in the order of readings."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.struct(*pt.OBS_ORDER).alias("at"), F.col(value).alias("value")))).alias(value)


def _map_readings(spark: SparkSession, batch: DataFrame, batch_id: int, patients: DataFrame, folder: str) -> DataFrame:
    """Readings of this micro-batch, and stored ones of devices whose installs it brings, with their patients."""
    rows = materialize(batch.select("topic", "partition", "offset", "value"))
    arrived = materialize(pt.install_events(rows.where(F.col("topic") == "device-installation")))
    installs = store(arrived, f"{folder}/state/installs", batch_id, INSTALLS)
    parsed = pt.observation_parse(rows.where(F.col("topic") == "device-event").drop("topic"))
    readings = store(parsed.select(_COLUMNS), f"{folder}/state/readings", batch_id, READING)
    changed = arrived.select("device_id", F.lit(True).alias("changed")).distinct()
    touched = readings.join(changed, "device_id", "left").where(F.col("changed") | (F.col("batch_id") == batch_id))
    touched = materialize(touched.select(_COLUMNS).distinct())
    governing = installs.drop("batch_id").distinct().join(touched.select("device_id"), "device_id", "left_semi")
    mapped = pt.patient_enrich(touched, materialize(pt.install_intervals(materialize(governing))), patients)
    return materialize(touched.join(mapped.select(*KEYS, "patient_id"), KEYS, "left").withColumn("day", day_of(F.col("observed_at"))))


def _before(days: DataFrame, changed: DataFrame) -> DataFrame:
    """What each changed patient's earlier days hand over, as readings that lie before all others."""
    latest = days.groupBy("patient_id", "day").agg(F.max_by(F.struct(*pt.VITALS, "pressure"), "batch_id").alias("d"))
    earlier = latest.join(changed, "patient_id").where(F.col("day") < F.col("since"))
    last = earlier.groupBy("patient_id").agg(*(F.max(f"d.{c}").alias(c) for c in [*pt.VITALS, "pressure"]))
    place = [F.lit(None).cast("timestamp").alias("observed_at"), F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset")]
    return last.select("patient_id", *place, *(F.col(c)["value"].alias(c) for c in pt.VITALS), F.col("pressure.value").alias("pressure"))


def watch_patients(records: DataFrame, patients: DataFrame, folder: str, checkpoint: str) -> None:
    """Run the monitor over all ``device-event`` and ``device-installation`` records that a stream holds now."""

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = _map_readings(spark, batch, batch_id, patients, folder)
        mapping = f"{folder}/state/mapped"
        touched.write.mode("overwrite").partitionBy("day").parquet(f"{mapping}/batch_id={batch_id}")
        versions = spark.read.schema(f"{READING}, patient_id bigint, batch_id bigint, day date").parquet(mapping).where(F.col("batch_id") <= batch_id)

        # Patients who gained or lost a reading, and their first day with a change.
        old = versions.where(F.col("batch_id") < batch_id).join(touched.select(KEYS), KEYS, "left_semi")
        changed = touched.select("patient_id", "day").unionByName(old.select("patient_id", "day")).where("patient_id is not null")
        changed = materialize(changed.groupBy("patient_id").agg(F.min("day").alias("since")))
        start = changed.agg(F.min("since")).first()[0]
        recent = versions.where(F.col("day") >= F.lit(start)).groupBy(KEYS).agg(
            F.max_by(F.struct(*_COLUMNS[2:], "patient_id", "day"), "batch_id").alias("r")).select(*KEYS, "r.*")
        current = materialize(recent.join(changed, "patient_id").where(F.col("day") >= F.col("since")).drop("since"))

        # Readings of one device at one time count once for alarms: the first by partition and offset.
        complete = (F.col("type") == "bloodPressure") & F.col("systolic").isNotNull() & F.col("diastolic").isNotNull()
        rest = [c for c in current.columns if c not in (*KEYS, "device_id", "observed_at")]
        single = current.groupBy("device_id", "observed_at").agg(F.min(F.struct(*KEYS, *rest)).alias("r")).select("device_id", "observed_at", "r.*")
        pressure = F.when(complete, F.struct("systolic", "diastolic"))
        ends = current.groupBy("patient_id", "day").agg(*(_last(c) for c in pt.VITALS))
        pressures = single.withColumn("pressure", pressure).groupBy("patient_id", "day").agg(_last("pressure"))
        # A day from which all readings moved away hands over nothing.
        emptied = old.select("patient_id", "day").where("patient_id is not null").distinct()
        summaries = emptied.join(ends, ["patient_id", "day"], "full").join(pressures, ["patient_id", "day"], "left")
        days = f"{folder}/state/days"
        summaries.write.mode("overwrite").parquet(f"{days}/batch_id={batch_id}")
        stored = spark.read.schema(StructType([*summaries.schema, StructField("batch_id", LongType())])).parquet(days).where(F.col("batch_id") <= batch_id)

        handed = materialize(_before(stored, changed))
        first = F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) - 1)
        handed = handed.withColumn("observed_at", first)
        vitals = pt.patient_vitals(materialize(current.select("patient_id", *pt.OBS_ORDER, *pt.VITALS).unionByName(handed.drop("pressure"))))
        known = handed.where("pressure is not null").select(
            "patient_id", *pt.OBS_ORDER, F.lit("bloodPressure").alias("type"), "pressure.*", F.lit(None).cast("string").alias("device_id"))
        alarms = pt.bp_alarm(materialize(single.select(known.columns).unionByName(known)), ("edge",), extra=("device_id",))

        judged = materialize(current.select(KEYS).unionByName(touched.select(KEYS)).distinct())
        for topic, found in ((VITALS_TOPIC, vitals), (ALARM_TOPIC, alarms.drop("mode"))):
            results = judged.join(found, KEYS, "left").withColumn("found", F.col("patient_id").isNotNull())
            results.write.mode("overwrite").parquet(f"{folder}/{topic}/results/batch_id={batch_id}")

    run_available(records.writeStream.foreachBatch(judge), checkpoint)


def published_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a patient's picture that still holds."""
    return latest_results(spark, f"{folder}/{VITALS_TOPIC}", KEYS)


def published_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Every alarm that still holds: a patient's move from normal to high blood pressure."""
    return latest_results(spark, f"{folder}/{ALARM_TOPIC}", KEYS)
