-- Per topic, the five keys with the most records.
WITH r AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key FROM topic_records WHERE key IS NOT NULL
), c AS (
  SELECT topic, key, count(*)::BIGINT AS records,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, key) AS rank
  FROM r GROUP BY topic, key
)
SELECT topic, CAST(rank AS INT) AS rank, key, records FROM c WHERE rank <= 5
