"""Live device monitors that publish to a status topic and correct themselves when heartbeats arrive late.

A monitor keeps its state in tables under ``state``, beside the progress of its stream:

- ``beats``: every heartbeat once, by day and micro-batch;
- ``spans``: the first and last beat of each device in each hour, a row for each micro-batch that touched it.

A micro-batch reads only the hours of devices that it brings, and the beats next to these hours, which ``spans``
names. Each silence between two beats is judged when one of them arrives, and a device's last silence while time
passes: the latest beat of any device is the clock, and a silence stays under watch until its last deadline is over.
Events go to the ``device-status`` topic at the end of each micro-batch, under the beat before their silence. Of one
silence the latest micro-batch counts, and a row without an event takes back what was said before. So the final
events don't depend on how the stream was cut, in which order beats arrived, or how often it was stopped. A repeated
micro-batch overwrites its own rows.

A device that sends a large share of all beats is split by hour.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import liveness
from ..operators.log import day_of
from ..session import materialize
from .restated import latest_results
from .source import run_available

TOPIC = "device-status"
BEATS = "device string, ts timestamp, hour bigint, batch_id bigint, day date"
SPANS = "device string, hour bigint, first timestamp, last timestamp, batch_id bigint"
EPOCH = "1970-01-01T00:00:00Z"


@dataclass(frozen=True)
class Watch:
    """What a monitor says about silences, and for how many seconds one can still lead to an event."""

    judge: Callable[[DataFrame, Column], DataFrame]
    horizon_s: float
    first_style: str | None = None


def timeout_watch(timeout_s: float, check_every_s: float, style: str = "alerts", announce_first: bool = False) -> Watch:
    """OFFLINE after ``timeout_s`` of silence, noticed at the next periodic check, and ONLINE at the next beat."""
    return Watch(lambda gaps, as_of: liveness.gap_events(gaps, as_of, timeout_s, check_every_s, style),
                 timeout_s + check_every_s, style if announce_first else None)


def tier_watch(tiers=liveness.DEFAULT_TIERS) -> Watch:
    """An event for each tier that a silence exceeds, and ``online`` at the next beat."""
    return Watch(lambda gaps, as_of: liveness.gap_tiers(gaps, as_of, tiers).withColumn("message", F.col("event")),
                 max(seconds for _, seconds in tiers))


def _stored(spark: SparkSession, folder: str, schema: str, before: Column) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).where(before)


def _hour_spans(rows: DataFrame) -> DataFrame:
    return rows.groupBy("device", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def watch_devices(beats: DataFrame, watch: Watch, folder: str, checkpoint: str) -> None:
    """Run a monitor over all beats (device, ts) that a stream holds now. ``status_events`` reads what it published."""

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
        arrived = materialize(batch.where("device is not null and ts is not null").select("device", "ts", hour).distinct())
        arrived.withColumn("day", day_of(F.col("ts"))).write.mode("overwrite").partitionBy("day").parquet(f"{folder}/state/beats/batch_id={batch_id}")
        bounds = arrived.groupBy("device", "hour").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        bounds.write.mode("overwrite").parquet(f"{folder}/state/spans/batch_id={batch_id}")

        # Hours touched by this micro-batch, with the beats around them.
        spans = _stored(spark, f"{folder}/state/spans", SPANS, F.col("batch_id") <= batch_id)
        known = _hour_spans(spans.join(arrived.select("device").distinct(), "device", "left_semi"))
        order = Window.partitionBy("device").orderBy("hour")
        around = known.withColumn("before", F.lag("last").over(order)).withColumn("beyond", F.lead("first").over(order))
        touched = materialize(around.join(arrived.select("device", "hour").distinct(), ["device", "hour"]))
        days = touched.select("device", "hour", day_of(F.timestamp_seconds(F.col("hour") * 3600)).alias("day"), "beyond")
        stored = _stored(spark, f"{folder}/state/beats", BEATS, F.col("batch_id") <= batch_id)
        inside = stored.join(days, ["device", "hour", "day"]).select("device", "hour", "ts", "beyond").distinct()
        following = F.lead("ts").over(Window.partitionBy("device", "hour").orderBy("ts"))
        gaps = inside.select("device", "ts", F.coalesce(following, "beyond").alias("next_ts"))
        gaps = gaps.unionByName(touched.where("before is not null").select("device", F.col("before").alias("ts"), F.col("first").alias("next_ts")))

        # Last silences whose deadlines the clock may have passed since the micro-batch before.
        clock = spans.agg(F.max("last").alias("now"), F.max(F.when(F.col("batch_id") < batch_id, F.col("last"))).alias("then")).first()
        if clock.now is None:
            return
        as_of = F.lit(clock.now)
        last = spans.groupBy("device").agg(F.max("last").alias("ts")).withColumn("next_ts", F.lit(None).cast("timestamp"))
        if clock.then is not None:
            last = last.where(F.unix_micros("ts") >= F.unix_micros(F.lit(clock.then)) - int(watch.horizon_s * 1_000_000))
        gaps = materialize(gaps.unionByName(last).distinct())

        events = watch.judge(gaps, as_of)
        judged = gaps.select("device", F.col("ts").alias("since"))
        if watch.first_style:
            # A first beat follows no other, so its event stands under the epoch.
            first = known.groupBy("device").agg(F.min("first").alias("ts"))
            start = F.lit(EPOCH).cast("timestamp").alias("since")
            events = events.unionByName(liveness.first_events(first, watch.first_style).select("device", start, "ts", "event", "message"))
            judged = judged.unionByName(first.select("device", start))
        results = judged.distinct().join(events, ["device", "since"], "left").withColumn("found", F.col("event").isNotNull())
        results.write.mode("overwrite").parquet(f"{folder}/{TOPIC}/results/batch_id={batch_id}")

    run_available(beats.writeStream.foreachBatch(judge), checkpoint)


def status_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events on the status topic that still hold: device, ts, event, message."""
    return latest_results(spark, f"{folder}/{TOPIC}", ["device", "since"]).select("device", "ts", "event", "message")


def device_states(spark: SparkSession, folder: str, timeout_s: float = 20) -> DataFrame:
    """The state that a monitor would go on with: each device's last beat and status, as of the latest beat of any."""
    last = spark.read.schema(SPANS).parquet(f"{folder}/state/spans").groupBy("device").agg(F.max("last").alias("ts"))
    return liveness.device_status(materialize(last), timeout_s)
