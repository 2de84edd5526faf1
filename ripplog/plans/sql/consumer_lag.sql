-- Lag of every consumer group partition.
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
)
SELECT cur."group", cur.topic, cur.partition, current_offset, e.end_offset,
       e.end_offset - coalesce(current_offset, e.start_offset) AS lag
FROM cur LEFT JOIN e USING (topic, partition)
