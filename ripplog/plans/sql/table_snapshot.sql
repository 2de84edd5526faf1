-- Current value of every price key; tombstones delete.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, key, value FROM topic_records WHERE topic = 'prices'
), l AS (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, timestamp DESC, partition DESC) AS rn
  FROM r WHERE key IS NOT NULL
)
SELECT key, value FROM l WHERE rn = 1 AND value IS NOT NULL
