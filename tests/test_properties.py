"""Property checks: expressions against plain Python on generated inputs, and routing laws."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ripplog.functions.geo import geohash
from ripplog.functions.keyhash import murmur2
from ripplog.functions.text import words
from ripplog.operators import delivery, log
from ripplog.sources.log import topic_records

from .test_functions import py_geohash, py_murmur2

SEPARATORS = re.compile(r'[ \t\n\x0b\f\r.?!;:/,"-]+')


def py_words(line):
    if line is None:
        return []
    trimmed = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", line)
    return [w for w in SEPARATORS.split(trimmed.lower()) if w]


TEXT = st.text(alphabet=st.sampled_from(list("aBc Zé\t\n.,!?-/\"':;()_1\x01\x0b")), max_size=40)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_words_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: r.w for r in df.select("i", words(F.col("s")).alias("w")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == py_words(s), repr(s)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=60))
def test_murmur2_matches_python(spark, keys):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k string")
    got = {r.i: r.h for r in df.select("i", murmur2(F.col("k")).alias("h")).collect()}
    for i, k in enumerate(keys):
        assert got[i] == py_murmur2(k.encode("utf-8"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=60))
def test_geohash_matches_bisection(spark, points):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(points)], "i int, lat double, lon double")
    got = {r.i: r.g for r in df.select("i", geohash(F.col("lat"), F.col("lon")).alias("g")).collect()}
    for i, (a, b) in enumerate(points):
        assert got[i] == py_geohash(a, b)


def test_dead_letters_plus_good_equal_input(spark, sf001):
    recs = topic_records(spark, sf001, "device-event", ["value"]).drop("topic")
    routed = delivery.dead_letter_split(recs, delivery.observation_reason(F.col("value")), "device-event")
    assert routed.count() == recs.count()
    assert routed.select("partition", "offset").distinct().count() == recs.count()
    assert routed.where("(route = 'dlq') != (reason is not null)").count() == 0
    joined = routed.join(recs.withColumnRenamed("value", "orig"), ["partition", "offset"])
    assert joined.where(~F.col("value").eqNullSafe(F.col("orig"))).count() == 0


def test_compaction_law_on_the_log(spark, sf001):
    prices = topic_records(spark, sf001, "prices", ["timestamp", "key", "value"]).drop("topic")
    once = log.compact(prices)
    assert sorted(log.compact(once).collect()) == sorted(once.collect())
    assert sorted(log.table_snapshot(once).collect()) == sorted(log.table_snapshot(prices).collect())
