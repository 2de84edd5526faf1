"""Batch jobs over the record log: text, GPS and log housekeeping.

Every job takes a SparkSession and the folder holding the tables, reads only
the topic and columns it needs, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import geo, log, text
from ..session import materialize, use_utc
from ..sources.log import distinct_records, read_table, topic_records, topic_scan as scan_topics

# Output formats of the two-topic consumer, one per subscribed topic.
CONSUMER_LINE_FORMATS = {
    "user-events": "Received user-events message - key: {key} value: {value}",
    "global-events": "Received global-events message - value: {value}",
}


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "topic_records")


def _text_tokens(spark, root, with_time=False):
    use_utc(spark)
    cols = ["value", "timestamp"] if with_time else ["value"]
    recs = topic_records(spark, root, "text-lines", cols).drop("topic")
    return text.tokenize(recs)


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count every word of the text-lines topic."""
    return text.word_count(_text_tokens(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of the text-lines topic with its source position."""
    return _text_tokens(spark, root).select("partition", "offset", "position", "word")


def count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Running count of each word after every occurrence, as an uncoalesced changelog."""
    return text.count_changelog(_text_tokens(spark, root, with_time=True))


def approx_word_topk(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent words, found from frequent-item candidates."""
    return text.approx_word_topk(_text_tokens(spark, root), 20)


def _fixes(spark, root):
    use_utc(spark)
    return geo.gps_parse(topic_records(spark, root, "gps-fixes", ["value"]).drop("topic"))


def gps_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed GPS fixes from tab-separated lines."""
    return _fixes(spark, root)


def parked_filter(spark: SparkSession, root: str) -> DataFrame:
    """GPS fixes of parked vehicles."""
    return geo.parked_filter(_fixes(spark, root)).select("partition", "offset", "vehicle_id", "speed", "lon", "lat")


def _keyed_fixes(spark, root):
    return geo.geohash_key(geo.parked_filter(_fixes(spark, root)))


def geohash_key(spark: SparkSession, root: str) -> DataFrame:
    """Parked fixes with their 7-character geohash and vehicle@cell key."""
    return _keyed_fixes(spark, root).select("partition", "offset", "geohash", "location_key")


def parking_count(spark: SparkSession, root: str) -> DataFrame:
    """Parked observations per vehicle and geohash cell."""
    return geo.parking_count(_keyed_fixes(spark, root))


def parking_hotspots_topk(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest parking cells with their distinct vehicles."""
    return geo.parking_hotspots_topk(_keyed_fixes(spark, root), 10)


def parking_visits(spark: SparkSession, root: str) -> DataFrame:
    """Where each vehicle stood, from when to when."""
    # The scans for the fix before and for the visit's number read their input twice: parse once.
    return geo.parking_visits(materialize(_fixes(spark, root)))


def gps_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: parked, moving and unusable GPS lines."""
    return geo.gps_quality_report(_fixes(spark, root))


def topic_scan(spark: SparkSession, root: str) -> DataFrame:
    """The user-events and global-events topics from the earliest offset."""
    return scan_topics(_log(spark, root), ["user-events", "global-events"], "earliest")


def two_topic_consumer(spark: SparkSession, root: str) -> DataFrame:
    """Render every user-events and global-events record as its topic's console line."""
    recs = scan_topics(_log(spark, root), list(CONSUMER_LINE_FORMATS), "earliest")
    return log.topic_dispatch(recs, CONSUMER_LINE_FORMATS)


def end_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Extent of every topic partition."""
    return log.end_offsets(distinct_records(_log(spark, root), None, ["partition", "offset"]))


def _prices(spark, root):
    return topic_records(spark, root, "prices", ["timestamp", "key", "value"]).drop("topic")


def compact(spark: SparkSession, root: str) -> DataFrame:
    """The prices changelog compacted up to each partition's end offset."""
    use_utc(spark)
    return log.compact(_prices(spark, root)).select("partition", "offset", "timestamp", "key", "value")


def table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current price of every sku; tombstones delete."""
    use_utc(spark)
    return log.table_snapshot(_prices(spark, root))


def compact_with_retention(spark: SparkSession, root: str) -> DataFrame:
    """Prices compacted, then records older than three days before the newest dropped."""
    use_utc(spark)
    return log.compact_with_retention(_prices(spark, root)).select("partition", "offset", "timestamp", "key", "value")


def retention_filter(spark: SparkSession, root: str) -> DataFrame:
    """user-events records surviving 3-day and 100,000-byte retention."""
    use_utc(spark)
    # Read by the time rule and by the size scan: de-duplicate once.
    recs = materialize(topic_records(spark, root, "user-events", ["timestamp", "value"]).drop("topic"))
    return log.retention_filter(recs, max_age_s=3 * 86400, max_bytes=100_000).select("partition", "offset", "timestamp")


def _orders(spark, root):
    use_utc(spark)
    # Read by several order-dependent steps (markers, stable offsets): de-duplicate once.
    return materialize(topic_records(spark, root, "orders", ["timestamp", "key", "value", "producer_id", "marker"])
                       .drop("topic"))


def read_committed(spark: SparkSession, root: str) -> DataFrame:
    """The orders topic as a read-committed consumer sees it."""
    return log.read_committed(_orders(spark, root)).select("partition", "offset", "key", "value")


def transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every producer transaction of the orders topic with its extent and outcome."""
    return log.transaction_summary(_orders(spark, root))


def last_stable_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per orders partition: end offset, last stable offset, open transactions, hidden rows."""
    return log.last_stable_offsets(_orders(spark, root))


def key_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether every user-events key sits in one partition, in send order."""
    use_utc(spark)
    # The previous-record scan reads its input twice: de-duplicate once.
    recs = materialize(topic_records(spark, root, "user-events", ["timestamp", "key"]))
    return log.key_order_audit(recs).select("key", "partitions", "inversions", "records", "ordered")


def offset_range_read(spark: SparkSession, root: str) -> DataFrame:
    """Ten payments records of partition 0 from its first offset + 2."""
    use_utc(spark)
    recs = topic_records(spark, root, "payments", ["key", "value"])
    part = recs.where(F.col("partition") == 0)
    start = log.scalar(part, F.min("offset") + 2)
    return log.offset_range_read(recs, 0, start, 10)


def keyed_layout(spark: SparkSession, root: str) -> DataFrame:
    """device-event records re-laid by key hash over 24 partitions, send order kept."""
    use_utc(spark)
    recs = materialize(topic_records(spark, root, "device-event", ["timestamp", "key", "value"]).drop("topic"))
    return log.keyed_layout(recs, 24)


def round_robin_layout(spark: SparkSession, root: str) -> DataFrame:
    """text-lines records spread round-robin over 3 partitions."""
    use_utc(spark)
    recs = topic_records(spark, root, "text-lines", ["value"]).drop("topic")
    return log.round_robin_layout(recs, 3)


def partition_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """How unevenly each topic spreads over partitions, and each partition's dominant key."""
    return log.partition_skew_report(distinct_records(_log(spark, root), None, ["partition", "offset", "key"]))


def hot_keys_topk(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, the five keys with the most records."""
    return log.hot_keys_topk(distinct_records(_log(spark, root), None, ["key"]), 5)


def topic_throughput_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Records and bytes per topic and UTC hour."""
    # Copies are found by their sizes: keys and values need not travel.
    sizes = _log(spark, root).withColumn("bytes", log.record_bytes())
    return log.topic_throughput_hourly(distinct_records(sizes, None, ["timestamp", "bytes"]))


# Topics whose producers use the default key partitioner.
HASH_PARTITIONED_TOPICS = ["device-heartbeat", "device-event", "prices", "user-events"]


def partition_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Keyed records not in the partition the default key hash assigns."""
    recs = distinct_records(_log(spark, root), HASH_PARTITIONED_TOPICS, ["key"])
    return log.partition_mismatch_audit(recs)


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys per topic, without an exact distinct count."""
    return log.approx_distinct_keys(_log(spark, root).select("topic", "key"))
