-- Unread records per group partition that three-day retention deletes.
WITH g AS (
  SELECT DISTINCT "group", topic, partition FROM consumer_commits
), l AS (
  SELECT "group", topic, partition, committed_offset,
         row_number() OVER (PARTITION BY "group", topic, partition ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_commits WHERE committed_offset IS NOT NULL
), cur AS (
  SELECT g."group", g.topic, g.partition, l.committed_offset AS current_offset
  FROM g LEFT JOIN l ON l."group" = g."group" AND l.topic = g.topic AND l.partition = g.partition AND l.rn = 1
), r AS (
  SELECT DISTINCT topic, partition, "offset", timestamp, marker, max(timestamp) OVER (PARTITION BY topic) - INTERVAL 3 DAY AS oldest
  FROM topic_records
)
SELECT cur."group", cur.topic, cur.partition, count_if(unread) AS unread, count_if(unread AND timestamp < oldest) AS expired,
       min(CASE WHEN unread AND timestamp >= oldest THEN timestamp END) + INTERVAL 3 DAY AS next_loss_at
FROM (SELECT cur.*, r.timestamp, r.oldest, r.marker IS NULL AND (current_offset IS NULL OR r."offset" >= current_offset) AS unread
      FROM cur JOIN r USING (topic, partition)) AS cur
GROUP BY ALL
