-- Throughput and nearest-rank latency percentiles per producer run.
WITH s AS (
  SELECT DISTINCT * FROM send_receipts
), l AS (
  SELECT run, (epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0 AS ms FROM s WHERE acked_at IS NOT NULL
), ranked AS (
  SELECT run, ms, row_number() OVER (PARTITION BY run ORDER BY ms) AS rn, count(*) OVER (PARTITION BY run) AS n FROM l
), p AS (
  SELECT run,
         min(ms) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_ms, min(ms) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms,
         min(ms) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_ms, min(ms) FILTER (WHERE rn >= ceil(0.999 * n)) AS p999_ms
  FROM ranked GROUP BY run
), b AS (
  SELECT run, count(*)::BIGINT AS records,
         (epoch_us(max(greatest(sent_at, coalesce(acked_at, sent_at)))) - epoch_us(min(sent_at))) / 1e6 AS dur,
         sum(size_bytes) AS bytes,
         sum(epoch_us(acked_at) - epoch_us(sent_at)) / count(acked_at) / 1000.0 AS avg_ms,
         max((epoch_us(acked_at) - epoch_us(sent_at)) / 1000.0) AS max_ms
  FROM s GROUP BY run
)
SELECT b.run, records, records / nullif(dur, 0) AS records_per_s, bytes / 1048576.0 / nullif(dur, 0) AS mb_per_s,
       avg_ms, max_ms, p50_ms, p95_ms, p99_ms, p999_ms
FROM b LEFT JOIN p USING (run)
