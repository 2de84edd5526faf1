-- Per vehicle: parked, moving and unusable GPS lines.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", string_split(value, chr(9)) AS f
  FROM topic_records WHERE topic = 'gps-fixes'
), g AS (
  SELECT f[1] AS vehicle_id, [regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g') FOR x IN [f[3], f[5], f[6]]] AS n FROM r
), p AS (
  SELECT vehicle_id,
         [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dD]?')
                 THEN TRY_CAST(regexp_replace(x, '[dD]$', '') AS DOUBLE)
               WHEN regexp_full_match(lower(x), '[+-]?(nan|inf|infinity)')
                 THEN TRY_CAST(x AS DOUBLE) END FOR x IN n] AS d
  FROM g
), q AS (
  SELECT vehicle_id, d[1] AS speed,
         coalesce(isfinite(d[1]) AND isfinite(d[2]) AND d[2] BETWEEN -180 AND 180
                  AND isfinite(d[3]) AND d[3] BETWEEN -90 AND 90, false) AS ok
  FROM p
)
SELECT vehicle_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE ok AND speed < 1.0)::BIGINT AS parked,
       count(*) FILTER (WHERE ok AND NOT speed < 1.0)::BIGINT AS moving,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS unusable
FROM q GROUP BY vehicle_id
