-- Last heartbeat and ONLINE/OFFLINE of every device (timeout 20 s, as of the latest beat).
WITH b AS (
  SELECT DISTINCT key AS device, timestamp AS ts FROM topic_records WHERE topic = 'device-heartbeat' AND key IS NOT NULL
), a AS (
  SELECT max(ts) AS as_of FROM b
), l AS (
  SELECT device, max(ts) AS last_seen FROM b GROUP BY device
)
SELECT device, last_seen, ((epoch_us(as_of) - epoch_us(last_seen)) // 1000000)::BIGINT AS age_s,
       CASE WHEN epoch_us(as_of) - epoch_us(last_seen) > 20000000 THEN 'OFFLINE' ELSE 'ONLINE' END AS status
FROM l, a
