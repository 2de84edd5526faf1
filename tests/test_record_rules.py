"""Rules for single records. All values are made up for these tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ripplog.functions.parse import is_json_object
from ripplog.functions.text import words
from ripplog.operators.patients import install_intervals, patient_enrich
from ripplog.operators.text import approx_word_topk


@pytest.mark.parametrize("text, good", [
    ('{"a": 1}', True), (' {"a": {"b": []}} \n', True), ('{"a": 1} x', False), ('{"a": 1}{"a": 2}', False),
    ('{"a": 1}}', False), ('{"a": 1}] x', False), ('{"a": 1}, 2', False), ('{"a": 1}, "b": 2', False), ("[1]", False), ("", False), (None, False),
])
def test_json_objects_stand_alone(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t"))).first()
    assert row[0] is good


def test_line_separator_is_no_line_end(spark):
    assert spark.createDataFrame([("abc \u0085",)], "t string").select(words(F.col("t"))).first()[0] == ["abc", "\u0085"]


@pytest.mark.parametrize("first, second", [(9, 1), (1, 9)])
def test_later_of_two_installs_at_one_time_wins(spark, first, second):
    at = datetime(2026, 3, 1, 12)
    events = spark.createDataFrame(
        [("d", at, 0, 0, "installed", first), ("d", at, 1, 0, "installed", second)],
        "device_id string, at timestamp, offset long, partition int, event string, patient_id long")
    readings = spark.createDataFrame([("d", datetime(2026, 3, 1, 13)), ("d", datetime(2026, 3, 3))], "device_id string, observed_at timestamp")
    patients = spark.createDataFrame([(1, 10), (9, 90)], "patient_id long, hospital_id long")
    found = patient_enrich(readings, install_intervals(events), patients).collect()
    assert [r["patient_id"] for r in found] == [second, second]


def test_top_words_after_many_equal_ones(spark):
    tokens = spark.createDataFrame([("same",)] * 500 + [(f"w{i}",) for i in range(3_000) for _ in range(1 + (i < 30))], "word string")
    found = approx_word_topk(tokens).collect()
    assert len(found) == 20 and tuple(found[0]) == ("same", 500.0)
    assert all(r["est_count"] == 2 for r in found[1:])
