-- Lag of every group partition at each of its commits.
WITH s AS (
  SELECT "group", topic, partition, committed_at, max(committed_offset) AS committed_offset
  FROM consumer_commits WHERE committed_offset IS NOT NULL GROUP BY ALL
), r AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp FROM topic_records
), e AS (
  SELECT topic, partition, min("offset") AS start_offset FROM r GROUP BY ALL
), h AS (
  SELECT s."group", s.topic, s.partition, s.committed_at AS sampled_at, s.committed_offset,
         coalesce((SELECT max(r."offset") FROM r WHERE r.topic = s.topic AND r.partition = s.partition
                   AND r.timestamp <= s.committed_at) + 1, e.start_offset) AS end_at
  FROM s JOIN e USING (topic, partition)
)
SELECT "group", topic, partition, sampled_at, committed_offset, end_at, end_at - committed_offset AS lag FROM h
