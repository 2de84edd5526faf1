"""Streaming sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.log import distinct_records
from ..sources.schemas import TOPIC_RECORDS


def table_stream(spark: SparkSession, folder: str, schema: StructType, table: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream with a declared schema.

    With ``table`` only ``<folder>/<table>.parquet`` is read, whether it is one file or a folder of them.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark streams a single file only if a pattern names it.
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]" if table else folder)


def log_stream(spark: SparkSession, folder: str, topics: Iterable[str], table: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The record log stream restricted to ``topics``."""
    df = table_stream(spark, folder, TOPIC_RECORDS, table, max_files_per_trigger)
    return df.where(F.col("topic").isin(list(topics)))


def distinct_stream(df: DataFrame, time_col: str = "timestamp", delay: str | None = None) -> DataFrame:
    """Drop repeated (topic, partition, offset) rows of a stream.

    By default the state keeps every record id seen, so copies count once however
    the input is cut into micro-batches. With ``delay`` (for example "1 day") the
    ids are evicted once the watermark passes their time plus the delay, which
    bounds the state; copies farther apart than that, and rows later than the
    watermark, are then no longer recognised.
    """
    if delay is None:
        return df.dropDuplicates(["topic", "partition", "offset"])
    return df.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_folder_writer(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each micro-batch to ``folder/batch_id=<id>``.

    A retried batch overwrites its own folder, so every batch lands exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def latest_per_key(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """The row of the latest batch for every key of a folder written by ``batch_folder_writer``."""
    df = spark.read.parquet(folder)
    cols = [c for c in df.columns if c not in (key, "batch_id")]
    last = df.groupBy(key).agg(F.max(F.struct("batch_id", *cols)).alias("_r"))
    return last.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def landed_log(records: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Append what a log stream holds now to the table in ``folder``, and return all records landed so far.

    Each micro-batch lands once, and copies count once. Jobs that look at neighbouring records (the
    next heartbeat, the install before a reading) run over this table, so that their results
    don't depend on how the stream was cut or in which order records arrived.
    """
    run_available(records.writeStream.foreachBatch(batch_folder_writer(folder)), checkpoint)
    return distinct_records(records.sparkSession.read.parquet(folder), None, TOPIC_RECORDS.fieldNames())
