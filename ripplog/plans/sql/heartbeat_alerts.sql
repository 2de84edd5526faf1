-- Outages (20 s timeout, 5 s checks) and recoveries of every device.
WITH b AS (
  SELECT DISTINCT key AS device, timestamp AS ts FROM topic_records WHERE topic = 'device-heartbeat' AND key IS NOT NULL
), a AS (
  SELECT max(ts) AS as_of FROM b
), nb AS (
  SELECT device, ts, lead(ts) OVER (PARTITION BY device ORDER BY ts) AS n FROM b
), o AS (
  SELECT device, ts, n, ((epoch_us(ts) + 20000000) // 5000000 + 1) * 5000000 AS d FROM nb
), g AS (
  SELECT o.* FROM o, a WHERE (n IS NOT NULL AND d < epoch_us(n)) OR (n IS NULL AND d <= epoch_us(a.as_of))
)
SELECT device, make_timestamp(d)::TIMESTAMPTZ AS ts, 'OFFLINE' AS event,
       device || ' is OFFLINE (last heartbeat ' || ((d - epoch_us(ts)) // 1000000) || 's ago)' AS message FROM g
UNION ALL
SELECT device, n, 'ONLINE', device || ' is back ONLINE' FROM g WHERE n IS NOT NULL
