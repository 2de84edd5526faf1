-- The first payments record of every payment id, by (timestamp, partition, offset).
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM topic_records WHERE topic = 'payments'
), p AS (
  SELECT json_extract_string(j, '$.paymentId') AS payment_id, partition, "offset", timestamp FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.paymentId') = 'VARCHAR'
)
SELECT payment_id, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY timestamp, partition, "offset") AS rn FROM p
) WHERE rn = 1
