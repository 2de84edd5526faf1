"""Log housekeeping: extents, compaction, snapshots, retention, transactions, layout and audits.

Inputs are distinct records (one row per topic, partition, offset). "Latest"
always means the highest offset. Per-key choices are aggregates over structs
led by the offset, which combine partially before the shuffle, so a hot key
costs one row per map task instead of one task for all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keyhash import with_key_partition
from .ordered import offset_bucket, time_bucket, with_filled, with_previous, with_row_number, with_running_sum
from .ranking import top_k_per_group


def end_offsets(records: DataFrame) -> DataFrame:
    """Extent of every (topic, partition): first offset, end offset (largest + 1) and stored records."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def _latest_row(cols: Sequence[str]) -> Column:
    return F.max(F.struct(F.col("offset"), *[F.col(c) for c in cols]))


def compact(records: DataFrame, before_offset: DataFrame | int | None = None,
            tombstone_grace_s: float | None = None, as_of: Column | None = None) -> DataFrame:
    """Keep only the latest record per (partition, key) below the cleaning point.

    ``before_offset`` is a number, or a DataFrame of (partition, before_offset),
    or None for each partition's end offset (everything is cleanable). Records
    at or past it pass through and supersede nothing; null-key records pass
    through; a latest tombstone stays, and with ``tombstone_grace_s`` it is
    removed once older than the grace period before ``as_of`` (default: the
    newest record time). Offsets are never renumbered.
    """
    cols = [c for c in records.columns if c not in ("partition", "offset", "key")]
    if before_offset is None:
        cleanable = F.lit(True)
        d = records
    elif isinstance(before_offset, DataFrame):
        d = records.join(before_offset.select("partition", F.col("before_offset").alias("_before")), "partition", "left")
        cleanable = F.col("_before").isNull() | (F.col("offset") < F.col("_before"))
    else:
        d = records
        cleanable = F.col("offset") < F.lit(before_offset)
    d = d.withColumn("_clean", F.coalesce(cleanable & F.col("key").isNotNull(), F.lit(False)))
    # One aggregate: cleanable rows collapse per (partition, key) to their latest; every other
    # row keeps its own group through its offset.
    group = F.when(~F.col("_clean"), F.col("offset"))
    kept = (d.groupBy("partition", "key", group.alias("_own")).agg(_latest_row(cols).alias("_r"))
            .select("partition", F.col("_r.offset").alias("offset"), "key", *[F.col(f"_r.{c}").alias(c) for c in cols]))
    if tombstone_grace_s is not None:
        now = latest_time(records) if as_of is None else as_of
        expired = (F.col("key").isNotNull() & F.col("value").isNull()
                   & (F.col("timestamp") < now - F.make_interval(secs=F.lit(tombstone_grace_s))))
        kept = kept.where(~expired)
    return kept


def table_snapshot(records: DataFrame) -> DataFrame:
    """Current value of every key: its latest record (offset, then timestamp, then partition)
    is chosen first and then dropped when it is a tombstone, so deleted keys stay deleted."""
    latest = (records.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.max(F.struct("offset", "timestamp", "partition", "value")).alias("_r")))
    return latest.where(F.col("_r.value").isNotNull()).select("key", F.col("_r.value").alias("value"))


def scalar(df: DataFrame, value: Column) -> Column:
    """A one-value aggregate of ``df`` (such as a largest time), computed once and used as a literal.

    Only the single value reaches the driver; as a literal it folds into
    filters, which then reach the Parquet scan.
    """
    return F.lit(df.select(value.alias("_v")).first()["_v"])


def latest_time(records: DataFrame, column: str = "timestamp") -> Column:
    """The largest ``column`` of ``records`` as a literal."""
    return scalar(records, F.max(column))


def retention_filter(records: DataFrame, as_of: Column | None = None, max_age_s: int = 3 * 86400,
                     max_bytes: int | None = 100_000, bucket_size: int = 1 << 20) -> DataFrame:
    """Records that time and size retention keep.

    Time: ``timestamp >= as_of - max_age``. Size: the UTF-8 bytes of the values
    of the record and all later records of its partition fit in ``max_bytes``.
    The suffix sum is a bucketed scan, so a large partition is summed in parallel.
    """
    as_of = latest_time(records) if as_of is None else as_of
    d = records.where(F.col("timestamp") >= as_of - F.make_interval(secs=F.lit(max_age_s)))
    if max_bytes is None:
        return d
    sized = with_running_sum(records.select("partition", "offset", "value"), ["partition"], ["offset"],
                             F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint"),
                             offset_bucket(F.col("offset"), bucket_size), "_suffix", descending=True)
    fits = sized.where(F.col("_suffix") <= max_bytes).select("partition", "offset")
    return d.join(fits, ["partition", "offset"], "left_semi")


def compact_with_retention(records: DataFrame, max_age_s: int = 3 * 86400) -> DataFrame:
    """Compact-and-delete cleanup: compact fully, then drop records older than the retention period."""
    as_of = latest_time(records)
    return compact(records).where(F.col("timestamp") >= as_of - F.make_interval(secs=F.lit(max_age_s)))


def assign_transactions(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Give each transactional data row its marker: the first marker of the same producer
    in the same partition at a higher offset (``marker_offset``, ``outcome``); null while open.

    One producer id serves successive transactions, so the match is by position,
    never by the id alone. The look-ahead is a bucketed scan over offsets.
    """
    tagged = records.withColumn(
        "_m", F.when(F.col("marker").isNotNull(), F.struct(F.col("offset").alias("at"), F.col("marker").alias("kind"))))
    filled = with_filled(tagged.where(F.col("producer_id").isNotNull()), ["partition", "producer_id"], ["offset"],
                         ["_m"], offset_bucket(F.col("offset"), bucket_size), "next", forward=False, inclusive=False)
    filled = filled.select(*records.columns, F.col("next_m.at").alias("marker_offset"),
                           F.col("next_m.kind").alias("outcome"))
    plain = (records.where(F.col("producer_id").isNull())
             .withColumn("marker_offset", F.lit(None).cast("bigint")).withColumn("outcome", F.lit(None).cast("string")))
    return filled.unionByName(plain)


def stable_offsets(assigned: DataFrame) -> DataFrame:
    """``last_stable_offsets`` from rows already given their markers by ``assign_transactions``."""
    data = assigned.where(F.col("marker").isNull())
    is_open = F.col("producer_id").isNotNull() & F.col("marker_offset").isNull()
    per = assigned.groupBy("partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.min(F.when(is_open & F.col("marker").isNull(), F.col("offset"))).alias("_first_open"),
        F.count_distinct(F.when(is_open & F.col("marker").isNull(), F.col("producer_id"))).alias("open_transactions"),
    ).withColumn("last_stable_offset", F.coalesce("_first_open", "end_offset"))
    hidden = (data.join(per.select("partition", "last_stable_offset"), "partition")
              .groupBy("partition").agg(F.count_if(F.col("offset") >= F.col("last_stable_offset")).alias("hidden")))
    return (per.join(hidden, "partition", "left")
            .select("partition", "end_offset", "last_stable_offset", "open_transactions",
                    F.coalesce("hidden", F.lit(0)).alias("hidden")))


def last_stable_offsets(records: DataFrame) -> DataFrame:
    """Per partition: end offset, last stable offset (first open transactional row, else the end),
    open transactions and the data rows hidden at or above the last stable offset."""
    return stable_offsets(assign_transactions(records))


def read_committed(records: DataFrame, isolation: str = "read_committed") -> DataFrame:
    """The data rows a consumer sees: markers never; under read_committed, no aborted rows
    and nothing at or past each partition's last stable offset."""
    if isolation == "read_uncommitted":
        return records.where(F.col("marker").isNull())
    if isolation != "read_committed":
        raise ValueError(f"unknown isolation {isolation!r}")
    t = assign_transactions(records)
    lso = stable_offsets(t).select("partition", "last_stable_offset")
    visible = (F.col("marker").isNull() & (F.col("offset") < F.col("last_stable_offset"))
               & (F.col("producer_id").isNull() | (F.col("outcome") == "COMMIT")))
    return t.join(lso, "partition").where(visible).select(*records.columns)


def transaction_summary(records: DataFrame) -> DataFrame:
    """One row per producer transaction: partition, producer, data extent, size, outcome, marker."""
    t = assign_transactions(records).where(F.col("producer_id").isNotNull())
    data = (t.where(F.col("marker").isNull())
            .groupBy("partition", "producer_id", "marker_offset")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("records")))
    markers = t.where(F.col("marker").isNotNull()).select(
        "partition", "producer_id", F.col("offset").alias("marker_offset"), F.col("marker").alias("outcome"))
    closed = markers.join(data, ["partition", "producer_id", "marker_offset"], "left").select(
        "partition", "producer_id", "first_offset", "last_offset",
        F.coalesce("records", F.lit(0)).alias("records"), "outcome", "marker_offset")
    opened = data.where(F.col("marker_offset").isNull()).select(
        "partition", "producer_id", "first_offset", "last_offset", "records",
        F.lit("OPEN").alias("outcome"), "marker_offset")
    return closed.unionByName(opened)


def key_order_audit(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Per key: partitions holding it, timestamp inversions between adjacent records of a
    partition in offset order, record count, and whether it is fully ordered."""
    keyed = records.where(F.col("key").isNotNull()).select("key", "partition", "offset", "timestamp")
    prev = with_previous(keyed, ["key", "partition"], ["offset"], ["timestamp"],
                         offset_bucket(F.col("offset"), bucket_size))
    return (prev.groupBy("key").agg(
        F.count_distinct("partition").alias("partitions"),
        F.count_if(F.col("timestamp") < F.col("prev_timestamp")).alias("inversions"),
        F.count(F.lit(1)).alias("records"))
        .withColumn("ordered", (F.col("partitions") == 1) & (F.col("inversions") == 0)))


def offset_range_read(records: DataFrame, partition: int, start: Column | int | None = None,
                      max_messages: int = 10) -> DataFrame:
    """The first ``max_messages`` records of one partition from ``start`` in offset order.

    ``start`` defaults to the partition's first offset. The limit is the feature:
    a consumer's single fetch.
    """
    part = records.where(F.col("partition") == partition)
    if start is None:
        start = scalar(part, F.min("offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    rows = part.where(F.col("offset") >= start_col).orderBy("offset").limit(max_messages)
    return rows.select(F.row_number().over(Window.orderBy("offset")).cast("int").alias("position"),
                       "offset", "key", "value")


def keyed_layout(records: DataFrame, partitions: int, bucket_seconds: int = 3600) -> DataFrame:
    """Lay records out as a keyed log: partition by the default key hash, offsets from 0
    per new partition in send order (timestamp, old partition, old offset)."""
    d = (with_key_partition(records.where(F.col("key").isNotNull()), "key", partitions, "_new")
         .withColumnRenamed("partition", "_src_partition").withColumnRenamed("offset", "_src_offset"))
    numbered = with_row_number(d, ["_new"], ["timestamp", "_src_partition", "_src_offset"],
                               time_bucket(F.col("timestamp"), bucket_seconds), "_n")
    return numbered.select(F.col("_new").alias("partition"), (F.col("_n") - 1).alias("offset"), "key", "value")


def sequence_numbers(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Add ``seq``: the 0-based rank of each record in (partition, offset) order over the whole input.

    Counted per (partition, offset range) bucket and carried across buckets, so no
    step needs all rows in one task.
    """
    bucket = F.struct(F.col("partition"), offset_bucket(F.col("offset"), bucket_size))
    n = with_row_number(records.withColumn("_all", F.lit(0)), ["_all"], ["partition", "offset"], bucket, "_n")
    return n.withColumn("seq", F.col("_n") - 1).drop("_n", "_all")


def round_robin_layout(records: DataFrame, partitions: int = 3) -> DataFrame:
    """Spread records evenly: sequence ``seq`` goes to partition ``seq % n`` at offset ``seq div n``."""
    s = sequence_numbers(records)
    return s.select("seq", (F.col("seq") % partitions).cast("int").alias("partition"),
                    F.floor(F.col("seq") / partitions).cast("bigint").alias("offset"), "value")


def partition_skew_report(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, share of the topic, dominant non-null key and its share."""
    per = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    keyed = (records.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key")
             .agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("topic", "partition")
             .agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("key"))).alias("_top")))
    totals = per.groupBy("topic").agg(F.sum("records").alias("_topic_total"))
    return (per.join(totals, "topic").join(keyed, ["topic", "partition"], "left")
            .select("topic", "partition", "records",
                    (F.col("records") / F.col("_topic_total")).alias("share"),
                    F.col("_top.key").alias("top_key"),
                    F.coalesce(-F.col("_top.neg") / F.col("records"), F.lit(0.0)).alias("top_key_share")))


def hot_keys_topk(records: DataFrame, k: int = 5) -> DataFrame:
    """Per topic, the ``k`` keys with the most records (ties by key)."""
    counts = records.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    return top_k_per_group(counts, ["topic"], [F.desc("records"), F.asc("key")], k).select(
        "topic", "rank", "key", "records")


def hour_of(ts: Column) -> Column:
    """The UTC hour a timestamp falls in, independent of the session time zone."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour_us)) * F.lit(hour_us))


def day_of(ts: Column) -> Column:
    """The UTC date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def record_bytes() -> Column:
    """The UTF-8 bytes of a record's key and value."""
    return (F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint")


def topic_throughput_hourly(sizes: DataFrame) -> DataFrame:
    """Records and bytes written to each topic per UTC hour, from records with their ``record_bytes`` as ``bytes``."""
    return sizes.groupBy("topic", hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"))


def partition_mismatch_audit(records: DataFrame) -> DataFrame:
    """Keyed records stored in a partition other than the default key hash assigns.

    A topic's partition count is its largest partition number + 1.
    """
    counts = records.groupBy("topic").agg((F.max("partition") + 1).alias("_n"))
    keyed = records.where(F.col("key").isNotNull()).join(counts, "topic")
    return (with_key_partition(keyed, "key", F.col("_n"), "expected_partition")
            .where(F.col("partition") != F.col("expected_partition"))
            .select("topic", "partition", "offset", "key", "expected_partition"))


def approx_distinct_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null keys per topic (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (records.where(F.col("key").isNotNull()).groupBy("topic")
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("est_keys")))


def topic_dispatch(records: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Render each record as the line its topic prescribes; a record of any other topic is an error.

    A format uses ``{key}`` and ``{value}``; a null key or value is written as ``null``.
    """
    key = F.coalesce(F.col("key"), F.lit("null"))
    value = F.coalesce(F.col("value"), F.lit("null"))
    line = None
    for topic, fmt in formats.items():
        parts = []
        rest = fmt
        while rest:
            i_k, i_v = rest.find("{key}"), rest.find("{value}")
            cands = [(i, t) for i, t in ((i_k, "key"), (i_v, "value")) if i >= 0]
            if not cands:
                parts.append(F.lit(rest))
                break
            i, t = min(cands)
            if i:
                parts.append(F.lit(rest[:i]))
            parts.append(key if t == "key" else value)
            rest = rest[i + len(t) + 2:]
        expr = F.concat(*parts)
        line = F.when(F.col("topic") == topic, expr) if line is None else line.when(F.col("topic") == topic, expr)
    line = line.otherwise(F.raise_error(F.concat(F.lit("unexpected topic: "), F.col("topic"))))
    return records.select("topic", "partition", "offset", line.alias("line"))
