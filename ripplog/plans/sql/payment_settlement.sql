-- Payments per account, day and currency, each paymentId charged once.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, key, CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM topic_records WHERE topic = 'payments'
), v AS (
  SELECT *, json_extract_string(j, '$.paymentId') AS payment_id FROM r
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.paymentId') = 'VARCHAR'
    AND json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
), f AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY timestamp, partition, "offset") = 1
)
SELECT key AS account, timestamp::DATE AS day,
       CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END AS currency,
       count(*) AS payments, sum(json_extract(j, '$.amount')::DOUBLE) AS amount
FROM f GROUP BY ALL
