"""Exact de-duplication of log records with a small memory.

A record is known by its topic, partition and offset. Offsets seen so far are bitmaps, one for every
32,768 offsets of a partition, instead of one state row for every record. Copies count once, however
far apart they arrive and however the stream is cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .merged import MergedTable
from .source import batch_folder_writer, run_available

SEEN = "topic string, partition int, bucket bigint, bits binary"
BUCKET = ["topic", "partition", "bucket"]


def seen_offsets(folder: str) -> MergedTable:
    """The table of offsets that a stream has seen."""
    return MergedTable(folder, SEEN, BUCKET, [F.bitmap_or_agg("bits").alias("bits")])


def has_bit(bits: Column, position: Column) -> Column:
    """Whether a bitmap of ``bitmap_construct_agg`` has the bit at a 0-based position."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def unseen_records(batch: DataFrame, batch_id: int, seen: MergedTable) -> DataFrame:
    """The records of a micro-batch that no earlier one brought, one of each; their offsets are then seen.

    One shuffle by partition and bucket serves both the comparison within the batch and the one with earlier offsets.
    """
    position = F.bitmap_bit_position("offset")
    placed = batch.withColumn("bucket", F.bitmap_bucket_number("offset"))
    seen.merge(placed.groupBy(*BUCKET).agg(F.bitmap_construct_agg(position).alias("bits")), batch_id)
    distinct = placed.repartition(*BUCKET).dropDuplicates([*BUCKET, "offset"])
    if batch_id == 0:
        return distinct.drop("bucket")
    earlier = seen.stored(batch.sparkSession, batch_id).groupBy(*BUCKET).agg(F.bitmap_or_agg("bits").alias("bits"))
    known = F.col("bits").isNotNull() & has_bit(F.col("bits"), position)
    return distinct.join(earlier, BUCKET, "left").where(~known).drop("bucket", "bits")


def land_once(records: DataFrame, folder: str, transform: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``transform`` of each micro-batch's new records to ``folder/rows/batch_id=N``.

    ``folder`` also holds the checkpoint and the offsets seen. A stream over the rows may start once this returns:
    a failed micro-batch is written anew by the next call.
    """
    seen = seen_offsets(f"{folder}/seen")
    nothing = transform(records.sparkSession.createDataFrame([], records.schema))
    nothing.write.mode("ignore").parquet(f"{folder}/rows/batch_id=-1")  # so that readers find a table before the first record
    write = batch_folder_writer(f"{folder}/rows", transform)
    run_available(records.writeStream.foreachBatch(lambda batch, n: write(unseen_records(batch, n, seen), n)), f"{folder}/checkpoint")
