-- Records each group would reprocess after a reset to 2026-03-04T00:00:00Z.
WITH g AS (
  SELECT DISTINCT "group", topic, partition FROM consumer_commits
), l AS (
  SELECT "group", topic, partition, committed_offset,
         row_number() OVER (PARTITION BY "group", topic, partition ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_commits WHERE committed_offset IS NOT NULL
), cur AS (
  SELECT g."group", g.topic, g.partition, l.committed_offset AS current_offset
  FROM g LEFT JOIN l ON l."group" = g."group" AND l.topic = g.topic AND l.partition = g.partition AND l.rn = 1
), e AS (
  SELECT topic, partition, min("offset") AS start_offset, max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL
), d AS (
  SELECT topic, partition, min("offset") FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-03-04 00:00:00+00') AS at_offset
  FROM topic_records GROUP BY ALL
), j AS (
  SELECT cur.*, least(greatest(coalesce(d.at_offset, e.end_offset), e.start_offset), e.end_offset) AS new_offset
  FROM cur JOIN e USING (topic, partition) JOIN d USING (topic, partition)
), r AS (
  SELECT DISTINCT topic, partition, "offset" FROM topic_records
), c AS (
  SELECT j."group", j.topic, j.partition,
         (SELECT count(*) FROM r WHERE r.topic = j.topic AND r.partition = j.partition
            AND r."offset" >= j.new_offset AND r."offset" < j.current_offset) AS n
  FROM j
)
SELECT "group", topic, sum(n)::BIGINT AS replayed, count(*) FILTER (WHERE n > 0)::BIGINT AS partitions FROM c GROUP BY ALL
