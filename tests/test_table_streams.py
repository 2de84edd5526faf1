"""Streaming jobs read a table that is a folder of files as they read a single file."""

import pytest
from tests.helpers import at, log_rows

from ripplog.plans import streams
from ripplog.sources.schemas import TABLES

# Made-up payloads.
READING = '{"header": {"deviceId": "d1", "observedAt": "2026-03-01T00:05:00Z", "type": "bloodPressure"}, "body": {"pulse": 80, "systolic": 170, "diastolic": 110}}'
INSTALL = '{"event": "installed", "deviceId": "d1", "patientId": 7, "at": "2026-03-01T00:00:00Z"}'
PAYMENT = '{"paymentId": "p1", "amount": 5}'


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Tables written as folders of two files each."""
    folder = str(tmp_path_factory.mktemp("tables"))
    log = [("device-heartbeat", 0, i, s, "d1", "") for i, s in enumerate((0, 100, 14500))]
    log += [("device-installation", 0, 0, 0, "d1", INSTALL), ("device-event", 0, 0, 300, "d1", READING), ("device-event", 0, 1, 301, "d1", "?")]
    log += [("payments", 0, 0, 0, "a", PAYMENT), ("payments", 0, 1, 1, "a", PAYMENT), ("payments", 0, 5000, 2, "a", "?")]
    rows = {
        "topic_records": log_rows(spark, log),
        "patients": spark.createDataFrame([(7, 1, "m", at(0), None)], TABLES["patients"]),
        "consumer_commits": spark.createDataFrame([("g", "payments", 0, 1, at(10), "m")], TABLES["consumer_commits"]),
        "consumer_deliveries": spark.createDataFrame(
            [("r", "w", at(s), "orders", 0, 0, "m1") for s in (1, 2)], TABLES["consumer_deliveries"]),
    }
    for name, df in rows.items():
        df.repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name, rows", [
    ("device_escalation_stream", 3),
    ("device_presence_stream", 5),
    ("idempotent_consumer_stream", 1),
    ("patient_monitor_stream", 1),
    ("heartbeat_monitor_stream", 4),
    ("patient_monitor_stream_installs", 1),
    ("stream_dead_letter_split", 2),
    ("poison_pill_consumer", 3),
    ("stream_dedup", 1),
    ("stream_lag_monitor", 1),
    ("stream_lag_alert", 1),
    ("stream_observation_parse", 1),
    ("stream_patient_enrich", 1),
])
def test_table_folder_is_streamed(spark, tables, name, rows):
    assert getattr(streams, name)(spark, tables).count() == rows
