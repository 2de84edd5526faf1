"""Archives and correcting streams give the batch result however their input is cut."""

import tempfile

from pyspark.sql import functions as F

from ripplog.operators import patients, progress
from ripplog.sources.log import distinct_records, read_table
from ripplog.sources.schemas import CONSUMER_COMMITS, TOPIC_RECORDS
from ripplog.streaming.archive import archive_log, read_archive
from ripplog.streaming.restated import enrich_readings, latest_results, raise_lag_alerts
from ripplog.streaming.source import table_stream


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_readings_before_their_installs(spark, sf0001):
    log = read_table(spark, sf0001, "topic_records")
    installs, readings = (log.where(F.col("topic") == t) for t in ("device-installation", "device-event"))
    register = read_table(spark, sf0001, "patients")
    work = tempfile.mkdtemp(prefix="ripplog-restated-")
    half = F.col("offset") % 2 == 0
    found = []
    for piece in (readings.where(half), installs.where(half), readings.where(~half).unionByName(installs.where(~half))):
        piece.write.mode("append").parquet(f"{work}/in")
        enrich_readings(table_stream(spark, f"{work}/in", TOPIC_RECORDS), register, f"{work}/table", f"{work}/ckpt")
        found.append(latest_results(spark, f"{work}/table", ["partition", "offset"]))
        if len(found) == 1:
            assert found[0].count() == 0
    plain = ["partition", "offset", "value"]
    intervals = patients.install_intervals(patients.install_events(distinct_records(installs, None, plain)))
    want = patients.patient_enrich(patients.observation_parse(distinct_records(readings, None, plain)), intervals, register)
    columns = ["partition", "offset", "device_id", "observed_at", "patient_id", "hospital_id"]
    assert _rows(found[-1], *columns) == _rows(want, *columns)


def test_lag_alerts_of_late_and_repeated_commits(spark, sf0001):
    commits = read_table(spark, sf0001, "consumer_commits")
    positions = distinct_records(read_table(spark, sf0001, "topic_records"), None, ["timestamp"]).checkpoint()
    work = tempfile.mkdtemp(prefix="ripplog-restated-")
    part = F.pmod(F.xxhash64("committed_at"), F.lit(3))
    for piece in (commits.where(part == 0), commits.where(part == 1), commits.where(part != 1)):
        piece.write.mode("append").parquet(f"{work}/in")
        raise_lag_alerts(table_stream(spark, f"{work}/in", CONSUMER_COMMITS), positions, f"{work}/table", f"{work}/ckpt", 5, 60)
    found = latest_results(spark, f"{work}/table", progress.GTP)
    want = progress.lag_alert(progress.consumer_lag_history(commits, positions), 5, 60)
    assert want.count() > 0
    assert _rows(found, *want.columns) == _rows(want, *want.columns)


def test_archive_adds_each_record_once(spark, sf0001):
    log = read_table(spark, sf0001, "topic_records")
    work = tempfile.mkdtemp(prefix="ripplog-archive-")
    half = F.col("offset") % 2 == 0
    for i, piece in enumerate((log.where(half), log, log)):
        piece.write.mode("append").parquet(f"{work}/in")
        # The last run has lost its progress and reads everything again.
        archive_log(table_stream(spark, f"{work}/in", TOPIC_RECORDS), f"{work}/archive", f"{work}/ckpt{i // 2}")
    found = read_archive(spark, f"{work}/archive")
    assert _rows(found, *TOPIC_RECORDS.fieldNames()) == _rows(log.distinct(), *TOPIC_RECORDS.fieldNames())
    assert found.where(F.col("day") != F.to_date("timestamp")).count() == 0
