"""Tables that a stream publishes one whole micro-batch at a time.

A table is a folder with ``rows`` and ``published``. Each attempt at a micro-batch writes its rows
to a folder of its own and is listed in ``published`` last. Readers follow the list, so that
they never see part of a batch, and of a repeated batch they see one attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.liveness import device_status
from ..operators.log import assign_transactions, stable_offsets
from ..session import materialize
from .once import seen_offsets, unseen_records
from .source import run_available

LISTED = "batch_id bigint, attempt string"
ORDERS = "partition int, offset bigint, timestamp timestamp, key string, value string, producer_id bigint, marker string"
STATUS = "device string, last_seen timestamp, age_s bigint, status string"


def create_table(spark: SparkSession, folder: str, schema: str) -> None:
    """An empty table, unless there is one already."""
    spark.createDataFrame([], LISTED).write.mode("ignore").parquet(f"{folder}/published")
    spark.createDataFrame([], f"{schema}, attempt string").write.mode("ignore").partitionBy("attempt").parquet(f"{folder}/rows")


def published_batches(spark: SparkSession, folder: str) -> DataFrame:
    """``batch_id`` and ``attempt`` of every published micro-batch."""
    listed = spark.read.schema(LISTED).parquet(f"{folder}/published")
    return listed.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def list_batch(spark: SparkSession, folder: str, batch_id: int, attempt: str) -> None:
    """Make the rows of an attempt visible."""
    spark.createDataFrame([(batch_id, attempt)], LISTED).coalesce(1).write.mode("append").parquet(f"{folder}/published")


def published_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all published micro-batches."""
    rows = spark.read.schema(f"{schema}, attempt string").parquet(f"{folder}/rows")
    return rows.join(published_batches(spark, folder), "attempt", "left_semi").drop("attempt")


def latest_version(spark: SparkSession, folder: str, schema: str, before: int | None = None, part: str = "rows") -> DataFrame:
    """The rows of the last published micro-batch alone, or of the last one ``before`` a batch."""
    batches = published_batches(spark, folder)
    if before is not None:
        batches = batches.where(F.col("batch_id") < before)
    last = batches.orderBy(F.desc("batch_id")).first()
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{part}/attempt={last.attempt}")


def publish_committed(records: DataFrame, folder: str, checkpoint: str) -> None:
    """Copy the committed data records of a transactional log stream to the table in ``folder``.

    A record is published once its transaction has committed and no earlier one of its partition
    is open. Until then it waits beside the table, from where the next micro-batch takes it up.
    Markers also decide records that arrive after them. Of successive markers of a producer with the same
    outcome only the last one stays, which decides the same offsets; what waits thus stops growing once
    transactions are closed. A producer's markers in a partition must arrive in order, its records need not.
    What is published is never withdrawn, should an older open transaction turn up later. Copies count once.
    """
    create_table(records.sparkSession, folder, ORDERS)
    seen = seen_offsets(f"{folder}/seen")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        waiting = latest_version(spark, folder, ORDERS, before=batch_id, part="waiting")
        new = unseen_records(batch.select("topic", *waiting.columns), batch_id, seen).drop("topic")
        rows = materialize(new.unionByName(waiting))
        decided = materialize(assign_transactions(rows))
        stable = stable_offsets(decided).select("partition", "last_stable_offset")
        placed = decided.join(F.broadcast(stable), "partition")
        is_marker, is_open = F.col("marker").isNotNull(), F.col("offset") >= F.col("last_stable_offset")
        committed = F.col("producer_id").isNull() | (F.col("outcome") == "COMMIT")
        decides = is_marker & ~F.col("marker").eqNullSafe(F.col("outcome"))  # a marker's own outcome is the next marker's
        placed.where(decides | (~is_marker & is_open)).select(*rows.columns).write.parquet(f"{folder}/waiting/attempt={attempt}")
        placed.where(~is_marker & ~is_open & committed).select(*rows.columns).write.parquet(f"{folder}/rows/attempt={attempt}")
        list_batch(spark, folder, batch_id, attempt)

    run_available(records.writeStream.foreachBatch(publish), checkpoint)


def publish_device_status(beats: DataFrame, folder: str, checkpoint: str, timeout_s: int = 20) -> None:
    """Keep the last heartbeat and the status of every device current as of the latest beat seen.

    Each micro-batch of ``beats`` (device, ts) publishes a new version of the whole table, since time
    that passes also changes devices without new beats. ``latest_version`` reads it.
    """
    create_table(beats.sparkSession, folder, STATUS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        known = latest_version(spark, folder, STATUS, before=batch_id).select("device", F.col("last_seen").alias("ts"))
        seen = batch.select("device", "ts").where(F.col("device").isNotNull()).unionByName(known)
        last = materialize(seen.groupBy("device").agg(F.max("ts").alias("ts")))
        device_status(last, timeout_s).write.parquet(f"{folder}/rows/attempt={attempt}")
        list_batch(spark, folder, batch_id, attempt)

    run_available(beats.writeStream.foreachBatch(publish), checkpoint)
