-- Lag samples above 1000, or rising for at least 30 minutes.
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
), l AS (
  SELECT *, end_at - committed_offset AS lag FROM h
), p AS (
  SELECT *, coalesce(lag > lag(lag) OVER w, false) AS rises FROM l
  WINDOW w AS (PARTITION BY "group", topic, partition ORDER BY sampled_at)
), q AS (
  SELECT *, max(CASE WHEN NOT rises THEN sampled_at END) OVER (PARTITION BY "group", topic, partition ORDER BY sampled_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start FROM p
), a AS (
  SELECT "group", topic, partition, sampled_at, lag, lag > 1000 AS above,
         rises AND coalesce(sampled_at >= run_start + INTERVAL 30 MINUTE, false) AS rising FROM q
)
SELECT * FROM a WHERE above OR rising
