"""What reading a log costs in large tables: memory of one task, and how often a payload is parsed."""

from pyspark.sql import functions as F
from tests.helpers import log_rows

from ripplog.operators.delivery import observation_reason
from ripplog.operators.ordered import offset_bucket, with_previous
from ripplog.operators.patients import bp_alarm, install_events, observation_parse, patient_enrich, patient_vitals
from ripplog.plans import batch_log, batch_patients
from ripplog.session import small_splits
from ripplog.sources.log import distinct_records


def _plan(df, kind):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_copies_are_compared_after_the_shuffle(spark):
    df = distinct_records(log_rows(spark, [("t", 0, 0, 0, "k", "v")] * 3 + [("t", 0, 1, 0, "k", "v")]), ["t"], ["value"])
    assert "HashAggregate" not in _plan(df, "sparkPlan").split("Exchange", 1)[1]
    assert df.count() == 2


def test_copies_are_compared_in_many_small_tasks(spark):
    df = distinct_records(log_rows(spark, [("t", 0, n, 0, "k", "v") for n in range(50)]), ["t"], ["value"])
    assert df.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ordered_scans_run_in_many_small_tasks(spark):
    rows = log_rows(spark, [("t", 0, n, n, "k", "v") for n in range(50)]).select("key", "offset")
    df = with_previous(rows, ["key"], ["offset"], ["offset"], offset_bucket(rows["offset"], 5))
    assert df.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_readings_are_compared_in_many_small_tasks(spark, tmp_path):
    # Made-up readings.
    event = '{"header":{"deviceId":"d","observedAt":"2026-03-01T00:00:00Z","type":"weight"},"body":{"weightKg":80}}'
    log_rows(spark, [("device-event", 0, n, 0, "d", event) for n in range(50)]).write.parquet(f"{tmp_path}/topic_records.parquet")
    df = batch_patients.observation_parse(spark, str(tmp_path))
    assert df.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_payloads_are_parsed_once(spark):
    log = log_rows(spark, [("t", 0, 0, 0, "k", "{}")])
    for df in (observation_parse(log), install_events(log), log.select(observation_reason(log["value"]))):
        # Once for the value, once for what follows it.
        assert _plan(df, "optimizedPlan").count("parseJson") <= 2


def test_json_nodes_come_from_one_parse(spark):
    log = log_rows(spark, [("t", 0, 0, 0, "k", "{}")])
    for df in (observation_parse(log), install_events(log), log.select(observation_reason(log["value"]).alias("reason"))):
        assert _plan(df, "optimizedPlan").count("parseJson") == 1


def test_sizes_travel_instead_of_payloads(spark, tmp_path):
    log_rows(spark, [("t", 0, 0, 0, "k", "four")] * 2 + [("t", 0, 1, 0, None, "x")]).write.parquet(f"{tmp_path}/topic_records.parquet")
    hours = batch_log.topic_throughput_hourly(spark, str(tmp_path))
    assert [(r.records, r.bytes) for r in hours.collect()] == [(2, 6)]
    assert "value#" not in _plan(hours, "optimizedPlan").split("RepartitionByExpression", 1)[0]


def test_readings_travel_instead_of_payloads(spark, tmp_path):
    event = '{"header":{"deviceId":"d","observedAt":"2026-03-01T00:00:00Z","type":"weight"},"body":{"weightKg":80}}'
    log_rows(spark, [("device-event", 0, 0, 0, "d", event)] * 2 + [("device-event", 0, 1, 0, "d", "no reading")]).write.parquet(f"{tmp_path}/topic_records.parquet")
    readings = batch_patients.observation_parse(spark, str(tmp_path))
    assert [(r.offset, r.weight_kg) for r in readings.collect()] == [(0, 80.0)]
    assert "value#" not in _plan(readings, "optimizedPlan").split("RepartitionByExpression", 1)[0]


def test_a_busy_day_of_one_patient_is_dealt_over_tasks(spark):
    # Made-up readings: one for each hour of a day, all of one patient's device.
    hours = spark.range(24).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("d").alias("device_id"), F.timestamp_seconds(F.col("id") * 3600).alias("observed_at"),
        F.lit("bloodPressure").alias("type"), F.lit(None).cast("double").alias("weight_kg"),
        *(F.lit(160 + F.col("id")).cast("int").alias(c) for c in ("pulse", "systolic", "diastolic")))
    installs = spark.sql("SELECT 'd' device_id, 7L patient_id, timestamp_seconds(0) installed_at, CAST(NULL AS timestamp) closed_at")
    enriched = patient_enrich(hours, installs, spark.sql("SELECT 7L patient_id, 1L hospital_id"))
    for df in (enriched, patient_vitals(enriched), bp_alarm(enriched, ("level",))):
        tasks = df.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in tasks) == 24
        assert len(tasks) > 1


def test_a_table_is_read_in_many_small_tasks(spark, tmp_path):
    spark.range(0, 40, 1, 40).write.parquet(str(tmp_path / "t"))
    shuffles, splits = spark.conf.get("spark.sql.shuffle.partitions"), "spark.sql.files.minPartitionNum"
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        with small_splits(spark):
            assert spark.read.parquet(str(tmp_path / "t")).rdd.getNumPartitions() == 40
        assert spark.conf.get(splits, None) is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
