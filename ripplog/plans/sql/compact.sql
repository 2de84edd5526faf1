-- Prices compacted up to each partition's end offset.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, key, value FROM topic_records WHERE topic = 'prices'
)
SELECT partition, "offset", timestamp, key, value FROM r WHERE key IS NULL
UNION ALL
SELECT partition, "offset", timestamp, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn FROM r WHERE key IS NOT NULL
) WHERE rn = 1
