-- Extent of every topic partition.
SELECT topic, partition, min("offset") AS start_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset")::BIGINT AS records
FROM topic_records GROUP BY topic, partition
