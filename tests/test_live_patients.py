"""The live patient monitor: the same vitals and alarms however the log arrives. All readings are made up for these tests."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ripplog.operators import patients as pt
from ripplog.session import materialize
from ripplog.sources.schemas import TOPIC_RECORDS
from ripplog.streaming import patients as live
from ripplog.streaming.source import table_stream

from .helpers import T0, log_rows, rows_of


def made_up_log():
    rng = random.Random(3)

    def iso(hours):
        return (T0 + timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")

    rows = [("device-installation", 0, i, 0, device, json.dumps({"event": event, "deviceId": device, "patientId": patient, "at": iso(at)}))
            for i, (device, event, patient, at) in enumerate([
                ("bp", "installed", 1, 0), ("bp2", "installed", 2, 5), ("bp", "installed", 2, 30), ("scale", "installed", 1, 2), ("bp2", "uninstalled", 2, 60)])]
    for i in range(60):
        device = rng.choice(["bp", "bp2", "scale"])
        body = {"weightKg": rng.choice([70, 71, None])} if device == "scale" else {
            "pulse": rng.choice([60, 61]), "systolic": rng.choice([120, 160, None]), "diastolic": rng.choice([80, 110])}
        header = {"deviceId": device, "observedAt": iso(rng.randint(0, 80)), "type": "weight" if device == "scale" else "bloodPressure"}
        rows.append(("device-event", i % 2, i, 1, device, json.dumps({"header": header, "body": body})))
    return rows + [("device-event", 0, 99, 1, "bp", "junk")]


@pytest.mark.parametrize("pieces", [1, 4])
def test_any_cut_and_restart_gives_the_batch_results(spark, tmp_path, pieces):
    rows = made_up_log()
    patients = spark.createDataFrame([(1, 10), (2, 20)], "patient_id long, hospital_id long")
    shuffled = random.Random(pieces).sample(rows, len(rows))
    out = str(tmp_path / "out")
    for i in range(pieces):
        log_rows(spark, shuffled[i::pieces]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        live.watch_patients(table_stream(spark, str(tmp_path / "in"), TOPIC_RECORDS), patients, out, str(tmp_path / "checkpoint"))
    log = log_rows(spark, rows)
    intervals = materialize(pt.install_intervals(pt.install_events(log.where("topic = 'device-installation'"))))
    readings = materialize(pt.patient_enrich(pt.observation_parse(log.where("topic = 'device-event'")), intervals, patients))
    columns = ("partition", "offset", "patient_id", "observed_at", *pt.VITALS)
    assert [repr(r) for r in rows_of(live.published_vitals(spark, out).na.fill(-1), *columns)] == [
        repr(r) for r in rows_of(pt.patient_vitals(readings).na.fill(-1), *columns)]
    first = readings.groupBy("device_id", "observed_at").agg(F.min(F.struct("partition", "offset")).alias("k")).select("k.*")
    alarms = pt.bp_alarm(materialize(readings.join(first, ["partition", "offset"])), ("edge",))
    columns = ("partition", "offset", "patient_id", "observed_at", "systolic", "diastolic")
    expected = rows_of(alarms, *columns)
    assert expected and rows_of(live.published_alarms(spark, out), *columns) == expected
