-- Typed GPS fixes parsed from tab-separated lines.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", string_split(value, chr(9)) AS f
  FROM topic_records WHERE topic = 'gps-fixes'
), g AS (
  SELECT partition, "offset", f[1] AS vehicle_id, f[2] AS t,
         [regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g') FOR x IN [f[3], f[4], f[5], f[6]]] AS n
  FROM r
), p AS (
  SELECT partition, "offset", vehicle_id, t,
         [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dD]?')
                 THEN TRY_CAST(regexp_replace(x, '[dD]$', '') AS DOUBLE)
               WHEN regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)')
                 THEN TRY_CAST(x AS DOUBLE) END FOR x IN n] AS d
  FROM g
)
SELECT partition, "offset", vehicle_id,
       CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
            THEN try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S')
                 + to_microseconds(CAST(rpad(left(coalesce(regexp_extract(t, '\.(\d+)Z', 1), ''), 6), 6, '0') AS BIGINT)) END AS ts,
       d[1] AS speed, d[2] AS heading, d[3] AS lon, d[4] AS lat
FROM p
