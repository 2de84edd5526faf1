"""Declared schemas of every table the jobs read. Nothing is inferred."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

HEADER = StructType([StructField("key", StringType()), StructField("value", StringType())])

# The record log: one row per stored record, plus transaction marker rows.
TOPIC_RECORDS = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("headers", ArrayType(HEADER)),
    StructField("producer_id", LongType()),
    StructField("marker", StringType()),
])

# Offset commits of consumer groups, as a history.
CONSUMER_COMMITS = StructType([
    StructField("group", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("committed_offset", LongType()),
    StructField("committed_at", TimestampType()),
    StructField("member_id", StringType()),
])

# Producer-side receipts, one per send attempt.
SEND_RECEIPTS = StructType([
    StructField("run", StringType()),
    StructField("acks", StringType()),
    StructField("name", StringType()),
    StructField("sent_at", TimestampType()),
    StructField("acked_at", TimestampType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("size_bytes", IntegerType()),
    StructField("error", StringType()),
])

# What consumer workers processed.
CONSUMER_DELIVERIES = StructType([
    StructField("run", StringType()),
    StructField("worker", StringType()),
    StructField("arrived_at", TimestampType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("message_id", StringType()),
])

# Schema registry content, one row per field of a subject version.
SCHEMA_FIELDS = StructType([
    StructField("subject", StringType()),
    StructField("version", IntegerType()),
    StructField("schema_id", IntegerType()),
    StructField("field", StringType()),
    StructField("type", StringType()),
    StructField("has_default", BooleanType()),
    StructField("default_json", StringType()),
])

PATIENTS = StructType([
    StructField("patient_id", LongType()),
    StructField("hospital_id", LongType()),
    StructField("mrn", StringType()),
    StructField("enrolled_at", TimestampType()),
    StructField("discharged_at", TimestampType()),
])

NURSE_ASSIGNMENTS = StructType([
    StructField("nurse_id", LongType()),
    StructField("patient_id", LongType()),
    StructField("assigned_at", TimestampType()),
    StructField("unassigned_at", TimestampType()),
])

VITALS_PATTERNS = StructType([
    StructField("pattern_id", LongType()),
    StructField("vital", StringType()),
    StructField("comparison", StringType()),
    StructField("threshold", DoubleType()),
    StructField("window_s", LongType()),
    StructField("min_readings", IntegerType()),
])

TABLES = {
    "topic_records": TOPIC_RECORDS,
    "consumer_commits": CONSUMER_COMMITS,
    "send_receipts": SEND_RECEIPTS,
    "consumer_deliveries": CONSUMER_DELIVERIES,
    "schema_fields": SCHEMA_FIELDS,
    "patients": PATIENTS,
    "nurse_assignments": NURSE_ASSIGNMENTS,
    "vitals_patterns": VITALS_PATTERNS,
}

# The log's own columns, named as Spark's Kafka source names them.
LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
