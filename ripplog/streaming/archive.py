"""An archive of a record log, split by topic and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..operators.log import day_of
from ..session import materialize
from ..sources.log import RECORD_ID, distinct_records
from ..sources.schemas import TOPIC_RECORDS
from .source import run_available

ARCHIVE = StructType([*TOPIC_RECORDS, StructField("day", DateType())])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All archived records. Filters on ``topic`` and ``day`` choose the folders that are read."""
    return spark.read.schema(ARCHIVE).parquet(folder)


def archive_log(records: DataFrame, folder: str, checkpoint: str) -> None:
    """Add every record of a log stream once to the archive in ``folder``, under its topic and UTC day.

    Each micro-batch leaves out what the archive already holds, and reads only the days it touches for
    that. Copies, batches repeated after a failure and second runs therefore add nothing, without a list
    of all records ever seen. Every record must have a timestamp, as brokers give it. Spark sizes the files:
    large days are split, small ones not.
    """
    spark = records.sparkSession
    spark.createDataFrame([], ARCHIVE).write.mode("ignore").partitionBy("topic", "day").parquet(folder)

    def archive(batch: DataFrame, batch_id: int) -> None:
        arrived = materialize(distinct_records(batch, None, TOPIC_RECORDS.fieldNames()).withColumn("day", day_of(F.col("timestamp"))))
        days = [row.day for row in arrived.select("day").distinct().collect()]
        stored = read_archive(batch.sparkSession, folder).where(F.col("day").isin(days)).select("day", *RECORD_ID)
        new = arrived.join(stored, ["day", *RECORD_ID], "left_anti").select(*ARCHIVE.fieldNames())
        new.hint("rebalance", "topic", "day").write.mode("append").partitionBy("topic", "day").parquet(folder)

    run_available(records.writeStream.foreachBatch(archive), checkpoint)
