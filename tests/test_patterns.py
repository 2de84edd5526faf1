"""Knowledge-base alerts against a plain evaluation of the rules; failure risk on held-out days."""

import random

from pyspark.sql import functions as F

from ripplog.operators import patterns
from ripplog.plans import batch_patients
from ripplog.sources.log import topic_records
from ripplog.sources.schemas import VITALS_PATTERNS
from ripplog.operators import delivery, liveness

from .helpers import at, elapsed


RULES = [(1, "pulse", ">", 100.0, 7200, 2), (2, "pulse", "<=", 50.0, 3600, 1), (3, "systolic", ">=", 140.0, 20_000, 4), (4, "weight_kg", "<", 45.0, 90_000, 3)]
MEETS = {">": lambda x, y: x > y, ">=": lambda x, y: x >= y, "<": lambda x, y: x < y, "<=": lambda x, y: x <= y}


def test_pattern_alerts_match_a_plain_evaluation(spark):
    # Made-up readings of two patients, some at the same time and some exactly one window apart.
    rng = random.Random(5)
    rows = [(rng.randint(1, 2), i, 0, rng.randint(0, 60) * 1800, rng.choice([None, 44.0, 46.0]), rng.choice([None, 50, 80, 101]), rng.choice([None, 120, 140]))
            for i in range(150)]
    readings = spark.createDataFrame(
        [(p, o, part, at(t), w, pulse, s) for p, o, part, t, w, pulse, s in rows],
        "patient_id long, offset long, partition int, observed_at timestamp, weight_kg double, pulse int, systolic int")
    table = spark.createDataFrame([*RULES, RULES[0], (9, None, ">", 1.0, 1, 1)], VITALS_PATTERNS)
    expected = set()
    for rule, vital, comparison, threshold, window, needed in RULES:
        column = {"weight_kg": 4, "pulse": 5, "systolic": 6}[vital]
        met = sorted((r for r in rows if r[column] is not None and MEETS[comparison](r[column], threshold)), key=lambda r: (r[3], r[1]))
        for i, r in enumerate(met):
            counted = [q for q in met[:i + 1] if q[0] == r[0] and r[3] - q[3] <= window]
            if len(counted) >= needed:
                expected.add((rule, r[1], float(counted[-needed][3])))
    found = {(r.pattern_id, r.offset, elapsed(r.since)) for r in patterns.vitals_pattern_alerts(readings, table).collect()}
    assert found == expected and {rule for rule, _, _ in found} == {1, 2, 3, 4}
    assert patterns.vitals_pattern_alerts(readings, table.limit(0)).count() == 0


def test_failure_prediction_held_out(spark, sf001):
    beats = liveness.heartbeats(topic_records(spark, sf001, "device-heartbeat", ["timestamp", "key"]))
    events = topic_records(spark, sf001, "device-event", ["timestamp", "key", "value"])
    dead = events.where(delivery.observation_reason(F.col("value")).isNotNull() & F.col("key").isNotNull())
    daily = patterns.device_daily_features(beats, dead)
    scores, held_out = patterns.device_failure_prediction(daily, holdout_days=2)
    rows = held_out.collect()
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    majority = max(sum(r.label for r in rows), len(rows) - sum(r.label for r in rows)) / len(rows)
    assert accuracy >= majority - 0.05
    s = scores.collect()
    assert len(s) == beats.select("device").distinct().count()
    assert all(0.0 <= r.risk <= 1.0 for r in s)
    assert batch_patients.device_failure_prediction(spark, sf001).count() == len(s)
