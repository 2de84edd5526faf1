"""ripplog: keyed record-log analytics on Spark.

Batch and Structured Streaming jobs over a Kafka-style record log stored as a
table (topic, partition, offset, timestamp, key, value): word counts, parked
vehicle counts per geohash cell, device heartbeat monitoring, patient vitals
and alarms, and the log housekeeping around them (compaction, committed reads,
lag, replay, de-duplication, dead letters and schema evolution).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
