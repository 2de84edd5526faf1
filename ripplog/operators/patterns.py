"""Vitals pattern alerts driven by a knowledge base of rules, and device failure risk.

The knowledge base is a table, so rules are data: a clinic adds or tunes a
pattern without changing code.
"""

from __future__ import annotations

import operator

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .liveness import latest_beat
from .log import day_of, scalar
from .ordered import time_bucket, with_next

ORDER = ["observed_at", "partition", "offset"]

COMPARISONS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


def vitals_pattern_alerts(enriched: DataFrame, patterns: DataFrame) -> DataFrame:
    """Readings that complete a risky pattern, with the pattern, the reading's value and the time of the first reading counted.

    A pattern is complete when at least ``min_readings`` readings of its ``vital``, this one included, meet its
    comparison with the threshold within the last ``window_s`` seconds. ``patterns`` is a small table that clinics
    edit; it is read on the driver. Repeated patterns count once; ones with nulls never match.

    Readings are grouped by patient, pattern and time range. Each also goes to the next range as context, so that a
    range sees the whole window before it, and no patient's readings meet in one task.
    """
    rules = [r for r in patterns.dropDuplicates(["pattern_id"]).orderBy("pattern_id").collect() if None not in tuple(r)]
    unknown = sorted({r.comparison for r in rules} - set(COMPARISONS))
    if unknown:
        raise ValueError(f"unknown comparisons {unknown!r}")

    def match(rule) -> Column:
        value = F.col(rule.vital).cast("double")
        return F.when(COMPARISONS[rule.comparison](value, rule.threshold), F.struct(
            F.lit(rule.pattern_id).cast("bigint").alias("pattern_id"), value.alias("value"),
            F.lit(rule.window_s * 1_000_000).cast("bigint").alias("width"), F.lit(rule.min_readings).alias("needed")))

    none = F.lit(None).cast("struct<pattern_id: bigint, value: double, width: bigint, needed: int>")
    met = enriched.select("patient_id", *ORDER, F.explode(F.array_compact(F.array(none, *map(match, rules)))).alias("m"))
    met = met.select("patient_id", *ORDER, F.unix_micros("observed_at").alias("us"), "m.*")
    own = F.floor(F.col("us") / F.col("width"))
    placed = met.withColumn("range", F.explode(F.array(own, own + 1))).withColumn("context", F.col("range") > own)
    window = Window.partitionBy("patient_id", "pattern_id", "range").orderBy(*ORDER)
    first = F.coalesce(*(F.when(F.col("needed") == n, F.lag("us", n - 1).over(window)) for n in sorted({r.min_readings for r in rules})), F.lit(None))
    found = placed.withColumn("first", first).where(~F.col("context") & (F.col("us") - F.col("first") <= F.col("width")))
    return found.select("pattern_id", "patient_id", *ORDER, "value", F.timestamp_micros("first").alias("since"))


def device_daily_features(beats: DataFrame, dead_letters: DataFrame, warn_s: float = 2 * 3600,
                          fail_s: float = 3 * 3600, bucket_seconds: int = 3600) -> DataFrame:
    """Per device and UTC day: beats, longest silence (hours), silences over the warning and
    failure tiers (each charged to the day its silence starts) and unreadable events."""
    as_of = latest_beat(beats)
    nb = with_next(beats, ["device"], ["ts"], ["ts"], time_bucket(F.col("ts"), bucket_seconds))
    gap = (F.coalesce(F.unix_micros("next_ts"), F.unix_micros(as_of)) - F.unix_micros("ts")) / F.lit(1e6)
    daily = nb.groupBy("device", day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("beats"),
        (F.max(gap) / 3600.0).alias("longest_silence_h"),
        F.count_if(gap > warn_s).alias("warnings"),
        F.count_if(gap > fail_s).alias("failures"))
    dl = dead_letters.groupBy(F.col("key").alias("device"), day_of(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("unreadable"))
    return (daily.join(dl, ["device", "day"], "left")
            .withColumn("unreadable", F.coalesce(F.col("unreadable"), F.lit(0))))


FEATURES = ["beats", "longest_silence_h", "warnings", "failures", "unreadable"]


def failure_training_set(daily: DataFrame) -> DataFrame:
    """Each device-day with its label: whether the device has a failure-tier silence the next day.

    A device without any beat on the next day fails; days before the last one of the log have a next day.
    """
    last_day = scalar(daily, F.max("day"))
    nxt = daily.select("device", F.date_sub("day", 1).alias("day"), (F.col("failures") > 0).alias("_fails_next"))
    return (daily.where(F.col("day") < last_day).join(nxt, ["device", "day"], "left")
            .withColumn("label", F.coalesce(F.col("_fails_next"), F.lit(True)).cast("double")).drop("_fails_next"))


def device_failure_prediction(daily: DataFrame, holdout_days: int = 2):
    """Fit a logistic model of next-day failure on all but the last ``holdout_days`` labelled days,
    then score every device's latest day.

    Returns (scores, held_out): scores has device, day, risk (probability of a
    failure-tier silence the next day) and at_risk (risk >= 0.5); held_out has the
    held-out days' labels and predictions for measuring accuracy.
    """
    labelled = failure_training_set(daily)
    last_labelled = labelled.select(F.max("day")).first()[0]
    cut = F.date_sub(F.lit(last_labelled), holdout_days - 1)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assemble.transform(labelled.where(F.col("day") < cut))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    held_out = model.transform(assemble.transform(labelled.where(F.col("day") >= cut))).select(
        "device", "day", "label", "prediction")
    latest = daily.groupBy("device").agg(F.max("day").alias("day")).join(daily, ["device", "day"])
    scored = model.transform(assemble.transform(latest))
    risk = vector_to_array("probability")[1]
    scores = scored.select("device", "day", risk.alias("risk"), (risk >= 0.5).alias("at_risk"))
    return scores, held_out
