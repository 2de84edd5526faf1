-- GPS fixes of parked vehicles: speed below 1.0, finite in-range coordinates.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", string_split(value, chr(9)) AS f
  FROM topic_records WHERE topic = 'gps-fixes'
), g AS (
  SELECT partition, "offset", f[1] AS vehicle_id,
         [regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g') FOR x IN [f[3], f[5], f[6]]] AS n
  FROM r
), p AS (
  SELECT partition, "offset", vehicle_id,
         [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dD]?')
                 THEN TRY_CAST(regexp_replace(x, '[dD]$', '') AS DOUBLE)
               WHEN regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)')
                 THEN TRY_CAST(x AS DOUBLE) END FOR x IN n] AS d
  FROM g
)
SELECT partition, "offset", vehicle_id, d[1] AS speed, d[2] AS lon, d[3] AS lat
FROM p
WHERE d[1] < 1.0 AND NOT isnan(d[1])
  AND isfinite(d[2]) AND d[2] BETWEEN -180 AND 180
  AND isfinite(d[3]) AND d[3] BETWEEN -90 AND 90
