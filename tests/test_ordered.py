"""Bucketed scans must equal plain window functions, whatever the bucket size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ripplog.operators.ordered import (
    count_below, offset_bucket, with_filled, with_next, with_previous, with_row_number, with_running_max,
    with_running_sum,
)


@pytest.fixture(scope="module")
def data(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "hot", ""]), i, rnd.choice([None, rnd.randint(-5, 9)])) for i in range(400)]
    rows += [("hot", 400 + i, i % 3) for i in range(200)]
    return spark.createDataFrame(rows, "k string, o long, v int")


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_scans_equal_windows(spark, data, size):
    b = offset_bucket(F.col("o"), size)
    w = Window.partitionBy("k").orderBy("o")
    v0 = F.coalesce(F.col("v"), F.lit(0))
    ref = data.select(
        "k", "o", F.lag("v").over(w).alias("pv"), F.lead("v").over(w).alias("nv"),
        F.sum(v0).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
        F.sum(v0).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("rsd"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rm"),
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("ff"),
        F.first("v", True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("bf"),
        F.row_number().over(w).alias("rn"))
    got = with_previous(data, ["k"], ["o"], ["v"], b)
    got = with_next(got, ["k"], ["o"], ["v"], b)
    got = with_running_sum(got, ["k"], ["o"], F.col("v"), b, "rs")
    got = with_running_sum(got, ["k"], ["o"], F.col("v"), b, "rsd", descending=True)
    got = with_running_max(got, ["k"], ["o"], F.col("v"), b, "rm")
    got = with_filled(got, ["k"], ["o"], ["v"], b, "ff_")
    got = with_filled(got, ["k"], ["o"], ["v"], b, "bf_", forward=False, inclusive=False)
    got = with_row_number(got, ["k"], ["o"], b, "rn")
    got = got.select("k", "o", F.col("prev_v").alias("pv"), F.col("next_v").alias("nv"), "rs", "rsd", "rm",
                     F.col("ff_v").alias("ff"), F.col("bf_v").alias("bf"), "rn")
    assert sorted(map(tuple, ref.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)


def test_count_below_brute_force(spark):
    rnd = random.Random(5)
    rows = [("t", rnd.randint(0, 2), rnd.randint(0, 300)) for _ in range(300)]
    pts = [("t", p, rnd.randint(-5, 310), i) for i, p in enumerate([0, 1, 2, 3] * 6)]
    rdf = spark.createDataFrame(rows, "topic string, partition int, offset long")
    pdf = spark.createDataFrame(pts, "topic string, partition int, at long, id int")
    got = {r.id: r.n for r in count_below(pdf, rdf, ["topic", "partition"], "at", "offset", "n", ["id"], 16).collect()}
    for topic, p, a, i in pts:
        assert got[i] == sum(1 for t, q, o in rows if q == p and o < a)


def test_fill_with_previous_in_one_scan(spark, data):
    b = offset_bucket(F.col("o"), 7)
    w = Window.partitionBy("k").orderBy("o")
    ref = data.select("k", "o", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("f"))
    ref = ref.withColumn("p", F.lag("f").over(Window.partitionBy("k").orderBy("o")))
    got = with_filled(data, ["k"], ["o"], ["v"], b, "f_", previous_prefix="p_").select(
        "k", "o", F.col("f_v").alias("f"), F.col("p_v").alias("p"))
    assert sorted(map(tuple, ref.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)


def test_count_between_brute_force(spark):
    from ripplog.operators.ordered import count_between
    rnd = random.Random(9)
    rows = [("t", rnd.randint(0, 1), rnd.randint(0, 200)) for _ in range(200)]
    spans = []
    for i in range(20):
        a, b = sorted([rnd.randint(-5, 210), rnd.randint(-5, 210)])
        spans.append(("t", i % 2, a, b, i))
    rdf = spark.createDataFrame(rows, "topic string, partition int, offset long")
    sdf = spark.createDataFrame(spans, "topic string, partition int, lo long, hi long, id int")
    got = {r.id: r.n for r in count_between(sdf, rdf, ["topic", "partition"], "lo", "hi", "offset", "n", ["id"], 16)
           .collect()}
    for _, p, a, b, i in spans:
        assert got[i] == sum(1 for _, q, o in rows if q == p and a <= o < b)
