-- Per producer run: sent, acknowledged, unconfirmed, failed, stored and lost sends.
WITH s AS (
  SELECT DISTINCT * FROM send_receipts
), st AS (
  SELECT s.*, EXISTS (SELECT 1 FROM topic_records t WHERE t.topic = s.topic AND t.key IS NOT DISTINCT FROM s.key
                      AND t.value IS NOT DISTINCT FROM s.value) AS stored
  FROM s
)
SELECT run, count(*)::BIGINT AS sent,
       count(*) FILTER (WHERE name = 'producer_send_success' AND "offset" >= 0)::BIGINT AS acked,
       count(*) FILTER (WHERE name = 'producer_send_success' AND "offset" = -1)::BIGINT AS unconfirmed,
       count(*) FILTER (WHERE name = 'producer_send_error')::BIGINT AS failed,
       count(*) FILTER (WHERE stored)::BIGINT AS stored,
       (count(*) - count(*) FILTER (WHERE stored))::BIGINT AS lost
FROM st GROUP BY run
