"""Batch jobs for schema evolution and for publishing records to topic folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import schemas
from ..session import fresh_dir, use_utc
from ..sources.log import distinct_records, read_table, topic_records
from ..sources.topics import append_batch, append_records, assign_offsets, log_ends, topic_rows

RECORDS = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
USER_SUBJECT = "user-profiles-value"

# The candidate user-profile schema under review: id int, name string, age int, no defaults.
CANDIDATE_USER_SCHEMA = [schemas.Field("id", "int"), schemas.Field("name", "string"), schemas.Field("age", "int")]


def _profiles(spark, root):
    use_utc(spark)
    return topic_records(spark, root, "user-profiles", ["headers", "value"]).drop("topic")


def versioned_decode(spark: SparkSession, root: str) -> DataFrame:
    """user-profiles records of every writer version read as the latest version."""
    versions = schemas.registry_versions(read_table(spark, root, "schema_fields"), USER_SUBJECT)
    decoded, dead = schemas.versioned_decode(_profiles(spark, root), versions)
    # Records with an unregistered schema id are set aside as dead letters.
    dead.withColumn("source_topic", F.lit("user-profiles")).write.parquet(fresh_dir(spark, "user-profiles-dlq"))
    return decoded.select("partition", "offset", "schema_id", "id", "name", "email", "tier")


def schema_compat_audit(spark: SparkSession, root: str) -> DataFrame:
    """The candidate user schema checked BACKWARD against every registered version."""
    versions = schemas.registry_versions(read_table(spark, root, "schema_fields"), USER_SUBJECT)
    return schemas.schema_compat_audit(_profiles(spark, root), versions, USER_SUBJECT, CANDIDATE_USER_SCHEMA,
                                       "BACKWARD")


def _registry(spark, root):
    fields = read_table(spark, root, "schema_fields")
    out = {}
    for subject in [r[0] for r in fields.select("subject").distinct().collect()]:
        for sid, fs in schemas.registry_versions(fields, subject).values():
            out[sid] = fs
    return out


def schema_validated_publish(spark: SparkSession, root: str) -> DataFrame:
    """Validate every user-profiles record against its registered schema version, republish the
    conforming ones and quarantine the rest; returns each record's verdict as published."""
    folder = fresh_dir(spark, "user-profiles-validated")
    publish_validated(spark, root, folder)
    out = spark.read.parquet(folder)
    return out.select("partition", "offset", "schema_id", (F.col("topic") == "user-profiles-validated").alias("ok"))


def publish_validated(spark: SparkSession, root: str, out_folder: str) -> None:
    """Republish conforming user-profiles records and quarantine the rest with a reason."""
    checked = schemas.validate_records(_profiles(spark, root), _registry(spark, root))
    routed = checked.select(
        F.when(F.col("ok"), F.lit("user-profiles-validated")).otherwise(F.lit("user-profiles-quarantine")).alias("topic"),
        "partition", "offset", "schema_id", "value",
        F.when(~F.col("ok"), F.lit("does_not_conform")).alias("reason"))
    append_records(routed, out_folder)


def topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Resend every user-events record to its topic by key hash over 8 partitions,
    continuing each partition from its log end; the appended records are returned."""
    use_utc(spark)
    log = distinct_records(read_table(spark, root, "topic_records"), ["user-events"], ["timestamp", "key", "value"])
    folder = fresh_dir(spark, "topics")
    append_batch(log.select("topic", "partition", "offset", "timestamp", "key", "value"), folder, "log")
    stored = topic_rows(spark, folder, RECORDS)
    batch = stored.select("timestamp", F.col("partition").alias("_sp"), F.col("offset").alias("_so"), "key", "value")
    sent = assign_offsets(batch, log_ends(spark, folder), "user-events", 8, ["timestamp", "_sp", "_so"])
    append_batch(sent, folder, "resent")
    return topic_rows(spark, folder, RECORDS, "resent").select("topic", "partition", "offset", "key", "value")
