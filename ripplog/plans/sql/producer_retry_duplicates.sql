-- Payments stored at two or more offsets.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM topic_records WHERE topic = 'payments'
), p AS (
  SELECT partition, "offset", json_extract_string(j, '$.paymentId') AS payment_id FROM r
  WHERE coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.paymentId') = 'VARCHAR', false)
)
SELECT payment_id, count(*)::BIGINT AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT partition)::BIGINT AS partitions
FROM p GROUP BY payment_id HAVING count(*) >= 2
