-- Warnings after 2 h and failures after 3 h of silence, with back-online events.
WITH b AS (
  SELECT DISTINCT key AS device, timestamp AS ts FROM topic_records WHERE topic = 'device-heartbeat' AND key IS NOT NULL
), a AS (
  SELECT max(ts) AS as_of FROM b
), nb AS (
  SELECT device, ts, lead(ts) OVER (PARTITION BY device ORDER BY ts) AS n FROM b
), g AS (
  SELECT nb.device, nb.ts, nb.n, epoch_us(coalesce(nb.n, a.as_of)) - epoch_us(nb.ts) AS gap FROM nb, a
)
SELECT device, ts + INTERVAL 2 HOUR AS ts, 'warning' AS event FROM g WHERE gap > 7200000000
UNION ALL
SELECT device, ts + INTERVAL 3 HOUR, 'failure' FROM g WHERE gap > 10800000000
UNION ALL
SELECT device, n, 'online' FROM g WHERE gap > 7200000000 AND n IS NOT NULL
