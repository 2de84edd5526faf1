-- Reset plans for every group partition under five strategies.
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
  SELECT cur.*, e.start_offset, e.end_offset, d.at_offset FROM cur JOIN e USING (topic, partition) JOIN d USING (topic, partition)
), s AS (
  SELECT "group", topic, partition, start_offset, end_offset, unnest([
    {'strategy': 'shift+1', 't': coalesce(current_offset, start_offset) + 1},
    {'strategy': 'shift-100', 't': coalesce(current_offset, start_offset) - 100},
    {'strategy': 'earliest', 't': start_offset},
    {'strategy': 'latest', 't': end_offset},
    {'strategy': 'datetime', 't': coalesce(at_offset, end_offset)}]) AS p
  FROM j
)
SELECT "group", topic, partition, p.strategy, least(greatest(p.t, start_offset), end_offset) AS new_offset FROM s
