-- text-lines records spread round-robin over 3 partitions.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM topic_records WHERE topic = 'text-lines'
), s AS (
  SELECT row_number() OVER (ORDER BY partition, "offset") - 1 AS seq, value FROM r
)
SELECT seq, CAST(seq % 3 AS INT) AS partition, seq // 3 AS "offset", value FROM s
