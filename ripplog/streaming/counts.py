"""Running counts over streams: words of text lines and parked GPS observations per cell.

Counts never expire (they run since the start of the log). Each micro-batch
publishes the counts that changed, as (key, value-as-text) records, to a counts
topic folder; a restarted job resumes from its checkpoint without recounting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import geo, text
from .once import land_once
from .source import batch_folder_writer, run_available


def word_tokens(records: DataFrame) -> DataFrame:
    """The words of text-lines records."""
    return text.tokenize(records.select("partition", "offset", "value")).select("word")


def parked_keys(records: DataFrame) -> DataFrame:
    """location_key of every parked fix of gps-fixes records."""
    fixes = geo.gps_parse(records.select("partition", "offset", "value"))
    return geo.geohash_key(geo.parked_filter(fixes)).select("location_key")


def publish_running_counts(records: DataFrame, keys: Callable[[DataFrame], DataFrame], counts_topic: str, checkpoint: str) -> None:
    """Count the keys found in the records since the start, and publish every changed count.

    ``keys`` turns records into rows with one key column. Records are de-duplicated first, and
    only the key counts of each micro-batch go on to the running sums.
    The counts topic receives (key, value) records: the key text and the count
    as decimal text, one folder per micro-batch, written once even on retry.
    """

    def counted(new: DataFrame) -> DataFrame:
        found = keys(new)
        return found.groupBy(F.col(found.columns[0]).alias("key")).agg(F.count(F.lit(1)).alias("count"))

    def as_records(df: DataFrame) -> DataFrame:
        return df.select("key", F.col("count").cast("string").alias("value"))

    land_once(records, f"{checkpoint}/arrivals", counted)
    arrivals = records.sparkSession.readStream.schema("key string, count bigint, batch_id bigint").parquet(f"{checkpoint}/arrivals/rows")
    sums = arrivals.groupBy("key").agg(F.sum("count").alias("count"))
    writer = sums.writeStream.outputMode("update").foreachBatch(batch_folder_writer(counts_topic, as_records))
    run_available(writer, f"{checkpoint}/sums")


def word_count_stream(log: DataFrame, counts_topic: str, checkpoint: str) -> None:
    """Running word counts of a text-lines log stream."""
    publish_running_counts(log, word_tokens, counts_topic, checkpoint)


def parking_count_stream(log: DataFrame, counts_topic: str, checkpoint: str) -> None:
    """Running parked-observation counts per vehicle@cell of a gps-fixes log stream."""
    publish_running_counts(log, parked_keys, counts_topic, checkpoint)
