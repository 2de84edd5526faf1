"""Reading the record log and its companion tables.

The log is a table with the column names of Spark's Kafka source, so every
operator runs the same over files or over a broker. Tables are always read
with their declared schema; filters on ``topic`` and column selections reach
the Parquet scan, so a job reads only the row groups and columns it needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import spread
from .schemas import LOG_COLUMNS, TABLES

RECORD_ID = ["topic", "partition", "offset"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_records(log: DataFrame, topics: Iterable[str] | None = None,
                     columns: Iterable[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset) of the chosen topics.

    Rows sharing that triple are identical copies, so distinct rows are distinct
    records. Rows are dealt out by the triple before they are compared: few are
    copies, and comparing them where they are read would keep nearly all rows of a
    large file split in one task's memory.
    """
    df = log
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    if columns is not None:
        keep = list(RECORD_ID) + [c for c in columns if c not in RECORD_ID]
        df = df.select(*keep)
    return spread(df, *RECORD_ID).distinct()


def topic_records(spark: SparkSession, root: str, topic: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Distinct records of one topic of the log stored under ``root``."""
    return distinct_records(read_table(spark, root, "topic_records"), [topic], columns)


def topic_scan(log: DataFrame, topics: Iterable[str], start: str = "earliest") -> DataFrame:
    """Subscribe to several topics: every record of them, once, as LOG rows.

    ``start='earliest'`` returns the whole retained log; ``'latest'`` returns
    nothing in a batch read, as a consumer positioned at the end would see.
    Topic names match exactly.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    df = distinct_records(log, topics, LOG_COLUMNS)
    if start == "latest":
        df = df.where(F.lit(False))
    return df.select(*LOG_COLUMNS)


def kafka_scan(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str],
               start: str = "earliest") -> DataFrame:
    """The same LOG rows read from a live broker through Spark's Kafka source.

    Needs the spark-sql-kafka package on the classpath; keys and values are
    decoded as UTF-8 strings as the file-based log stores them.
    """
    raw = (spark.read.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", start)
           .load())
    return raw.select("topic", "partition", "offset", "timestamp",
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
