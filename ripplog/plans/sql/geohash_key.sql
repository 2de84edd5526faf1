-- Parked fixes with their 7-character geohash (bisection written out bit by bit) and vehicle@cell key.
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
), k AS (
  SELECT partition, "offset", vehicle_id, d[2] AS lon, d[3] AS lat FROM p
  WHERE d[1] < 1.0 AND NOT isnan(d[1])
    AND isfinite(d[2]) AND d[2] BETWEEN -180 AND 180
    AND isfinite(d[3]) AND d[3] BETWEEN -90 AND 90
), bits AS (
  -- 35 bisection steps, alternating longitude (even steps) and latitude (odd steps).
  SELECT partition, "offset", vehicle_id,
         list_reduce(range(35),
           lambda acc, i: CASE WHEN i % 2 = 0 THEN
               CASE WHEN lon >= (acc.lo1 + acc.hi1) / 2
                    THEN {'lo1': (acc.lo1 + acc.hi1) / 2, 'hi1': acc.hi1, 'lo2': acc.lo2, 'hi2': acc.hi2, 'z': acc.z * 2 + 1}
                    ELSE {'lo1': acc.lo1, 'hi1': (acc.lo1 + acc.hi1) / 2, 'lo2': acc.lo2, 'hi2': acc.hi2, 'z': acc.z * 2} END
             ELSE
               CASE WHEN lat >= (acc.lo2 + acc.hi2) / 2
                    THEN {'lo1': acc.lo1, 'hi1': acc.hi1, 'lo2': (acc.lo2 + acc.hi2) / 2, 'hi2': acc.hi2, 'z': acc.z * 2 + 1}
                    ELSE {'lo1': acc.lo1, 'hi1': acc.hi1, 'lo2': acc.lo2, 'hi2': (acc.lo2 + acc.hi2) / 2, 'z': acc.z * 2} END
             END,
           {'lo1': -180.0::DOUBLE, 'hi1': 180.0::DOUBLE, 'lo2': -90.0::DOUBLE, 'hi2': 90.0::DOUBLE, 'z': 0::BIGINT}).z AS z
  FROM k
), h AS (
  SELECT partition, "offset", vehicle_id,
         array_to_string([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((z >> (5 * (6 - c))) & 31)::INT + 1, 1) FOR c IN range(7)], '') AS geohash
  FROM bits
)
SELECT partition, "offset", geohash, vehicle_id || '@' || geohash AS location_key FROM h
