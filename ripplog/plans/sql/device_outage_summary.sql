-- Per device: beats, gaps over 2 h and 3 h, and the longest gap.
WITH b AS (
  SELECT DISTINCT key AS device, timestamp AS ts FROM topic_records WHERE topic = 'device-heartbeat' AND key IS NOT NULL
), a AS (
  SELECT max(ts) AS as_of FROM b
), nb AS (
  SELECT device, ts, lead(ts) OVER (PARTITION BY device ORDER BY ts) AS n FROM b
), g AS (
  SELECT nb.device, epoch_us(coalesce(nb.n, a.as_of)) - epoch_us(nb.ts) AS gap FROM nb, a
)
SELECT device, count(*)::BIGINT AS beats, count(*) FILTER (WHERE gap > 7200000000)::BIGINT AS warnings,
       count(*) FILTER (WHERE gap > 10800000000)::BIGINT AS failures, (max(gap) // 1000000)::BIGINT AS longest_gap_s
FROM g GROUP BY device
