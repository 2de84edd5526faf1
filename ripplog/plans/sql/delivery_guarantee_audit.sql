-- Exactly-once, at-least-once or at-most-once per consumer run.
WITH d AS (
  SELECT run, topic, partition, "offset", count(*) AS n FROM consumer_deliveries GROUP BY ALL
), rg AS (
  SELECT run, topic, partition, min("offset") AS lo, max("offset") AS hi, sum(n - 1) AS dup FROM d GROUP BY ALL
), data AS (
  SELECT DISTINCT topic, partition, "offset" FROM topic_records WHERE marker IS NULL
), m AS (
  SELECT rg.run, rg.dup,
         (SELECT count(*) FROM data x WHERE x.topic = rg.topic AND x.partition = rg.partition AND x."offset" BETWEEN rg.lo AND rg.hi
            AND NOT EXISTS (SELECT 1 FROM d WHERE d.run = rg.run AND d.topic = x.topic AND d.partition = x.partition
                            AND d."offset" = x."offset")) AS missing
  FROM rg
), a AS (
  SELECT run, sum(missing)::BIGINT AS missing, sum(dup)::BIGINT AS duplicated FROM m GROUP BY run
)
SELECT run, missing, duplicated,
       CASE WHEN missing = 0 AND duplicated = 0 THEN 'exactly_once' WHEN missing = 0 THEN 'at_least_once'
            WHEN duplicated = 0 THEN 'at_most_once' ELSE 'none' END AS guarantee
FROM a
