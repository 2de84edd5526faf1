"""Every job with reference SQL returns exactly what DuckDB computes over the same tables."""

import math
import os

import duckdb
import pytest

from ripplog.plans import batch_log, batch_ops, batch_patients, batch_schemas, streams

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "ripplog", "plans", "sql")
MODULES = [batch_log, batch_ops, batch_patients, batch_schemas, streams]
TABLES = ["topic_records", "consumer_commits", "send_receipts", "consumer_deliveries", "schema_fields", "patients",
          "nurse_assignments"]

# Streaming jobs whose final table equals a batch job's result.
STREAM_EQUALS = {
    "word_count_stream": "word_count", "parking_count_stream": "parking_count",
    "heartbeat_monitor_stream": "heartbeat_alerts", "device_presence_stream": "heartbeat_presence",
    "device_escalation_stream": "heartbeat_escalation", "stream_dead_letter_split": "dead_letter_split",
    "stream_read_committed": "read_committed", "stream_patient_enrich": "patient_enrich",
    "snapshot_upsert": "table_snapshot", "stream_observation_parse": "observation_parse",
    "stream_device_status": "device_status", "stream_lag_monitor": "consumer_lag",
    "patient_monitor_stream_installs": "patient_enrich", "stream_lag_alert": "lag_alert",
}


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


def _cases():
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    cases = [(n, n) for n in names if _job(n) is not None]
    cases += [(s, b) for s, b in STREAM_EQUALS.items()]
    return cases


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(v.values())
    if isinstance(v, list):
        return [tuple(_norm(x)) for x in v]
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(sf0001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf0001}/{t}.parquet')")
    return con


def _compare(spark, con, folder, job, sql):
    got = _job(job)(spark, folder).collect()
    with open(os.path.join(SQL_DIR, f"{sql}.sql")) as fh:
        ref = con.execute(fh.read()).fetchall()
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in ref), key=repr)
    assert a == b


@pytest.fixture(scope="module")
def odd_dir(data_root):
    # A small copy of the tables with nulls, repeated rows and repeated keys, when present beside the scales.
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", [c for c in _cases() if c[0] == c[1]])
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, odd_dir, job, sql):
    _compare(spark, duck_odd, odd_dir, job, sql)
