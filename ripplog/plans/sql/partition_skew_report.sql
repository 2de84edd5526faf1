-- Spread of each topic over its partitions and each partition's dominant key.
WITH r AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key FROM topic_records
), p AS (
  SELECT topic, partition, count(*)::BIGINT AS records FROM r GROUP BY topic, partition
), k AS (
  SELECT topic, partition, key, count(*) AS n,
         row_number() OVER (PARTITION BY topic, partition ORDER BY count(*) DESC, key) AS rn
  FROM r WHERE key IS NOT NULL GROUP BY topic, partition, key
)
SELECT p.topic, p.partition, p.records, p.records / sum(p.records) OVER (PARTITION BY p.topic) AS share,
       k.key AS top_key, coalesce(k.n / p.records, 0.0) AS top_key_share
FROM p LEFT JOIN k ON k.topic = p.topic AND k.partition = p.partition AND k.rn = 1
