-- Per orders partition: end offset, last stable offset, open transactions and hidden data rows.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value, producer_id, marker
  FROM topic_records WHERE topic = 'orders'
), m AS (
  SELECT partition, producer_id, "offset" AS moff, marker AS outcome FROM r WHERE marker IS NOT NULL AND producer_id IS NOT NULL
), d AS (
  -- each transactional data row meets the first marker of its producer above it
  SELECT r.partition, r."offset", r.key, r.value, r.producer_id, m.moff, m.outcome
  FROM r ASOF LEFT JOIN m ON r.partition = m.partition AND r.producer_id = m.producer_id AND r."offset" < m.moff
  WHERE r.marker IS NULL
), p AS (
  SELECT partition, max("offset") + 1 AS end_offset FROM r GROUP BY partition
), o AS (
  SELECT partition, min("offset") AS first_open, count(DISTINCT producer_id) AS open_transactions
  FROM d WHERE producer_id IS NOT NULL AND moff IS NULL GROUP BY partition
), l AS (
  SELECT p.partition, p.end_offset, coalesce(o.first_open, p.end_offset) AS last_stable_offset,
         coalesce(o.open_transactions, 0)::BIGINT AS open_transactions
  FROM p LEFT JOIN o USING (partition)
)
SELECT l.partition, l.end_offset, l.last_stable_offset, l.open_transactions,
       (SELECT count(*) FROM d WHERE d.partition = l.partition AND d."offset" >= l.last_stable_offset)::BIGINT AS hidden
FROM l
