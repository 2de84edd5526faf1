-- Whether every user-events key sits in one partition, in send order.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, key FROM topic_records
  WHERE topic = 'user-events' AND key IS NOT NULL
), l AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY key, partition ORDER BY "offset") AS prev FROM r
), a AS (
  SELECT key, count(DISTINCT partition)::BIGINT AS partitions,
         count(*) FILTER (WHERE timestamp < prev)::BIGINT AS inversions, count(*)::BIGINT AS records
  FROM l GROUP BY key
)
SELECT key, partitions, inversions, records, partitions = 1 AND inversions = 0 AS ordered FROM a
