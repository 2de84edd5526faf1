-- device-event records re-laid by key hash over 24 partitions, send order kept.
WITH k AS (
  SELECT DISTINCT ON (partition, "offset") partition AS src_partition, "offset" AS src_offset, timestamp, key, value
  FROM topic_records WHERE topic = 'device-event' AND key IS NOT NULL
), m AS (
  SELECT *, [('0x' || substr(hex(encode(key)), 2 * i + 1, 2))::BIGINT FOR i IN range(octet_length(encode(key)))] AS b
  FROM k
), w AS (
  -- murmur2: seed 0x9747b28c, multiplier 0x5bd1e995, little-endian 4-byte words, unsigned 32-bit arithmetic
  SELECT *, len(b) AS n,
         [b[4 * j + 1] | (b[4 * j + 2] << 8) | (b[4 * j + 3] << 16) | (b[4 * j + 4] << 24) FOR j IN range(len(b) // 4)] AS words
  FROM m
), x AS (
  SELECT *, [xor((v * 1540483477) & 4294967295, ((v * 1540483477) & 4294967295) >> 24) FOR v IN words] AS k1
  FROM w
), y AS (
  SELECT *, list_reduce([(v * 1540483477) & 4294967295 FOR v IN k1],
                        lambda h, v: xor((h * 1540483477) & 4294967295, v),
                        xor(2538058380, n)) AS h0
  FROM x
), t AS (
  SELECT *,
    CASE WHEN n % 4 >= 3 THEN xor(h0, b[n - (n % 4) + 3] << 16) ELSE h0 END AS h1
  FROM y
), u AS (
  SELECT *, CASE WHEN n % 4 >= 2 THEN xor(h1, b[n - (n % 4) + 2] << 8) ELSE h1 END AS h2 FROM t
), v AS (
  SELECT *, CASE WHEN n % 4 >= 1 THEN (xor(h2, b[n - (n % 4) + 1]) * 1540483477) & 4294967295 ELSE h2 END AS h3 FROM u
), z AS (
  SELECT *, (xor(h3, h3 >> 13) * 1540483477) & 4294967295 AS h4 FROM v
), hashed AS (
  SELECT *, xor(h4, h4 >> 15) & 2147483647 AS positive FROM z
)
SELECT CAST(positive % 24 AS INT) AS partition,
       row_number() OVER (PARTITION BY positive % 24 ORDER BY timestamp, src_partition, src_offset) - 1 AS "offset", key, value
FROM hashed
