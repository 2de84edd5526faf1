"""Delivery: dead letters, send reconciliation, redelivery, idempotence and latency reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import from_json_text, is_json_object, iso_instant, json_number, json_string, json_value, node_string
from .ordered import count_between, with_running_sum

# Observation types a device event may carry.
OBSERVATION_TYPES = ["weight", "bloodPressure"]
OBSERVATION_HEADER = "header: struct<deviceId: variant, observedAt: variant, type: variant>"


def observation_reason(value: Column) -> Column:
    """Why a device event cannot be read: null when readable or a tombstone, else
    'not_json', 'bad_header' or 'unknown_type', checked in that order."""
    def reason(event: Column, is_object: Column) -> Column:
        header = event["header"]
        header_ok = node_string(header["deviceId"]).isNotNull() & iso_instant(node_string(header["observedAt"])).isNotNull()
        kind = node_string(header["type"])
        return (F.when(~is_object, F.lit("not_json"))
                .when(~header_ok, F.lit("bad_header"))
                .when(~F.coalesce(kind.isin(OBSERVATION_TYPES), F.lit(False)), F.lit("unknown_type")))

    return F.when(value.isNotNull(), from_json_text(value, f"struct<{OBSERVATION_HEADER}>", reason))


def dead_letter_split(records: DataFrame, reason: Column, source_topic: str, good_route: str = "good") -> DataFrame:
    """Route every record to exactly one output with its payload intact.

    ``reason`` is null for a record that passes. Dead letters go to
    ``<topic>-dlq`` and keep their source partition and offset.
    """
    r = records.withColumn("reason", reason)
    bad = F.col("reason").isNotNull()
    return r.select(
        *[c for c in records.columns if c != "value"],
        F.when(bad, F.lit("dlq")).otherwise(F.lit(good_route)).alias("route"),
        F.when(bad, F.lit(f"{source_topic}-dlq")).otherwise(F.lit(source_topic)).alias("target_topic"),
        "reason", "value")


def payment_reason(value: Column) -> Column:
    """Why a payment is a dead letter: 'null_value', 'unparseable' (not a JSON object) or
    'missing_field' (no string paymentId or numeric amount); null when valid."""
    v = json_value(value)
    complete = json_string(v, "$.paymentId").isNotNull() & json_number(v, "$.amount").isNotNull()
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~is_json_object(value), F.lit("unparseable"))
            .when(~complete, F.lit("missing_field")))


def dead_letter_summary(dead_letters: DataFrame) -> DataFrame:
    """Dead letters per (topic, reason): how many, and the earliest record time."""
    return dead_letters.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"))


def send_reconcile(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Per producer run: sent, acknowledged, unconfirmed (offset -1), failed, stored and lost sends.

    A send is stored when the log holds a record of its topic with the same key
    and value (null equal to null).
    """
    r = receipts.dropDuplicates()
    stored_keys = log.select("topic", "key", "value").dropDuplicates()
    cond = [r["topic"] == stored_keys["topic"], r["key"].eqNullSafe(stored_keys["key"]),
            r["value"].eqNullSafe(stored_keys["value"])]
    stored = r.join(stored_keys, cond, "left_semi").withColumn("_stored", F.lit(1))
    success = F.col("name") == "producer_send_success"
    counts = r.withColumn("_s", F.lit(0)).unionByName(stored.drop("_stored").withColumn("_s", F.lit(1)))
    return counts.groupBy("run").agg(
        F.count_if(F.col("_s") == 0).alias("sent"),
        F.count_if((F.col("_s") == 0) & success & (F.col("offset") >= 0)).alias("acked"),
        F.count_if((F.col("_s") == 0) & success & (F.col("offset") == -1)).alias("unconfirmed"),
        F.count_if((F.col("_s") == 0) & (F.col("name") == "producer_send_error")).alias("failed"),
        F.count_if(F.col("_s") == 1).alias("stored"),
    ).withColumn("lost", F.col("sent") - F.col("stored"))


def duplicate_report(deliveries: DataFrame) -> DataFrame:
    """Message ids delivered two or more times, with their delivery count."""
    return (deliveries.where(F.col("message_id").isNotNull()).groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("deliveries")).where(F.col("deliveries") >= 2))


def redelivery_overlap(deliveries: DataFrame, worker_a: str = "worker-a", worker_b: str = "worker-b") -> DataFrame:
    """Per run, the distinct message ids handled by both workers."""
    return (deliveries.where(F.col("message_id").isNotNull())
            .groupBy("run", "message_id")
            .agg(F.max(F.col("worker") == worker_a).alias("_a"), F.max(F.col("worker") == worker_b).alias("_b"))
            .where(F.col("_a") & F.col("_b")).select("run", "message_id"))


DELIVERY_ID = ["run", "worker", "arrived_at", "partition", "offset"]
# Which delivery of an id came first: by arrival, then run, worker, partition, offset.
DELIVERY_ORDER = ["arrived_at", "run", "worker", "partition", "offset"]


def idempotent_consume(deliveries: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """PROCESS the first delivery of each id (by arrival, then run, worker, partition,
    offset) unless the ledger already holds it; SKIP every other delivery."""
    d = deliveries.where(F.col("message_id").isNotNull()).dropDuplicates(DELIVERY_ID)
    first = d.groupBy("message_id").agg(F.min(F.struct(*DELIVERY_ORDER)).alias("_f"))
    if ledger is not None:
        first = first.join(ledger.select("message_id"), "message_id", "left_anti")
    first = first.select("message_id", *[F.col(f"_f.{c}").alias(c) for c in DELIVERY_ID], F.lit(True).alias("_first"))
    j = d.join(first, ["message_id", *DELIVERY_ID], "left")
    action = F.when(F.col("_first"), F.lit("PROCESS")).otherwise(F.lit("SKIP"))
    return j.select(*DELIVERY_ID[:3], "partition", "offset", "message_id", action.alias("action"))


def latency_ms(receipts: DataFrame) -> Column:
    """Acknowledgement latency in milliseconds (null when unacknowledged)."""
    return (F.unix_micros("acked_at") - F.unix_micros("sent_at")) / F.lit(1000.0)


def exact_percentiles(values: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                      names: Sequence[str], bucket_width: float = 1.0) -> DataFrame:
    """Nearest-rank percentiles per key: the smallest value whose share of values at or
    below it reaches q.

    Values are first counted per distinct value (a partial aggregate), then the
    cumulative count runs as a bucketed scan over value ranges, so one large key
    is ranked in parallel instead of being sorted in a single task.
    """
    v = values.where(F.col(value).isNotNull())
    per = v.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    cum = with_running_sum(per, keys, [value], F.col("_n"), F.floor(F.col(value) / F.lit(bucket_width)).cast("bigint"),
                           "_cum")
    totals = per.groupBy(*keys).agg(F.sum("_n").alias("_total"))
    j = cum.join(totals, list(keys))
    aggs = [F.min(F.when(F.col("_cum") >= F.ceil(F.lit(q) * F.col("_total")), F.col(value))).alias(n)
            for q, n in zip(qs, names)]
    return j.groupBy(*keys).agg(*aggs)


def delivery_latency_report(receipts: DataFrame) -> DataFrame:
    """Per producer run: records, records/s, MB/s (2^20 bytes), and mean, max, p50, p95,
    p99, p99.9 acknowledgement latency in milliseconds."""
    r = (receipts.dropDuplicates().withColumn("_lat", latency_ms(receipts))
         .withColumn("_lat_us", F.unix_micros("acked_at") - F.unix_micros("sent_at")))
    end = F.max(F.greatest(F.col("sent_at"), F.coalesce(F.col("acked_at"), F.col("sent_at"))))
    base = r.groupBy("run").agg(
        F.count(F.lit(1)).alias("records"),
        ((F.unix_micros(end) - F.unix_micros(F.min("sent_at"))) / F.lit(1e6)).alias("_dur"),
        F.sum("size_bytes").alias("_bytes"),
        (F.sum("_lat_us") / F.count("_lat_us") / F.lit(1000.0)).alias("avg_ms"), F.max("_lat").alias("max_ms"))
    pct = exact_percentiles(r.select("run", "_lat"), ["run"], "_lat", [0.5, 0.95, 0.99, 0.999],
                            ["p50_ms", "p95_ms", "p99_ms", "p999_ms"])
    dur = F.when(F.col("_dur") > 0, F.col("_dur"))
    return base.join(pct, "run", "left").select(
        "run", "records", (F.col("records") / dur).alias("records_per_s"),
        (F.col("_bytes") / F.lit(1048576.0) / dur).alias("mb_per_s"),
        "avg_ms", "max_ms", "p50_ms", "p95_ms", "p99_ms", "p999_ms")


def approx_latency_percentiles(receipts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 latency per run (rank error about 1/accuracy) and exact n."""
    r = receipts.dropDuplicates().withColumn("_lat", latency_ms(receipts)).where(F.col("_lat").isNotNull())
    p = F.percentile_approx("_lat", [0.5, 0.95, 0.99], accuracy)
    return r.groupBy("run").agg(F.count(F.lit(1)).alias("n"), p.alias("_p")).select(
        "run", "n", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), F.col("_p")[2].alias("p99_ms"))


def delivery_guarantee_audit(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Classify each consumer run by comparing its deliveries with the log.

    Per run and partition the covered range spans the smallest to the largest
    delivered offset. missing: data rows of the log inside it never delivered;
    duplicated: deliveries beyond the first of each record.
    """
    d = deliveries
    per_rec = d.groupBy("run", "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    data = log.where(F.col("marker").isNull()).select("topic", "partition", "offset")
    delivered_data = per_rec.join(data, ["topic", "partition", "offset"], "left_semi")
    ranges = per_rec.groupBy("run", "topic", "partition").agg(
        F.min("offset").alias("_lo"), (F.max("offset") + 1).alias("_hi"),
        F.sum(F.col("_n") - 1).alias("_dup"))
    both = count_between(ranges, data, ["topic", "partition"], "_lo", "_hi", "offset", "_expected",
                         ["run", "topic", "partition"])
    got = delivered_data.groupBy("run", "topic", "partition").agg(F.count(F.lit(1)).alias("_got"))
    per_part = both.join(got, ["run", "topic", "partition"], "left").select(
        "run", (F.col("_expected") - F.coalesce(F.col("_got"), F.lit(0))).alias("_missing"), "_dup")
    out = per_part.groupBy("run").agg(F.sum("_missing").cast("bigint").alias("missing"),
                                      F.sum("_dup").cast("bigint").alias("duplicated"))
    g = (F.when((F.col("missing") == 0) & (F.col("duplicated") == 0), "exactly_once")
         .when(F.col("missing") == 0, "at_least_once")
         .when(F.col("duplicated") == 0, "at_most_once").otherwise("none"))
    return out.withColumn("guarantee", g)


def producer_retry_duplicates(records: DataFrame) -> DataFrame:
    """Payments stored at two or more offsets: copies, first and last offset, partitions."""
    v = json_value(F.col("value"))
    pid = F.when(is_json_object(F.col("value")), json_string(v, "$.paymentId"))
    return (records.withColumn("payment_id", pid).where(F.col("payment_id").isNotNull())
            .groupBy("payment_id").agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
                                       F.max("offset").alias("last_offset"),
                                       F.count_distinct("partition").alias("partitions"))
            .where(F.col("copies") >= 2))


def payment_settlement(payments: DataFrame) -> DataFrame:
    """Payments and amount per account (the record key), UTC day and currency, each paymentId charged once.

    ``payments`` holds valid payments only. Of several records with one paymentId the first by
    timestamp, partition and offset is charged. A missing currency is null.
    """
    v = json_value(F.col("value"))
    read = payments.select(
        json_string(v, "$.paymentId").alias("payment_id"), "timestamp", "partition", "offset", F.col("key").alias("account"),
        json_string(v, "$.currency").alias("currency"), json_number(v, "$.amount").alias("amount"))
    first = read.groupBy("payment_id").agg(
        F.min(F.struct("timestamp", "partition", "offset", "account", "currency", "amount")).alias("_p"))
    return first.select("_p.*").groupBy("account", F.to_date("timestamp").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
