-- Ten payments records of partition 0 from its first offset + 2.
WITH r AS (
  SELECT DISTINCT ON ("offset") "offset", key, value FROM topic_records WHERE topic = 'payments' AND partition = 0
), s AS (
  SELECT * FROM r WHERE "offset" >= (SELECT min("offset") + 2 FROM r) ORDER BY "offset" LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY "offset") AS INT) AS position, "offset", key, value FROM s
