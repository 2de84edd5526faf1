-- Typed weight and blood-pressure observations.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM topic_records WHERE topic = 'device-event'
), f AS (
  SELECT partition, "offset", j,
         json_type(j, '$.header.deviceId') AS td, json_type(j, '$.header.observedAt') AS tt, json_type(j, '$.header.type') AS tk,
         json_extract_string(j, '$.header.observedAt') AS t, json_extract_string(j, '$.header.type') AS kind,
         json_type(j, '$.body.weightKg') AS tw, json_type(j, '$.body.pulse') AS tp,
         json_type(j, '$.body.systolic') AS ts_, json_type(j, '$.body.diastolic') AS tdi
  FROM r WHERE json_type(j) = 'OBJECT'
), obs AS (
  SELECT partition, "offset", json_extract_string(j, '$.header.deviceId') AS device_id,
         try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(left(coalesce(regexp_extract(t, '\.(\d+)Z', 1), ''), 6), 6, '0') AS BIGINT)) AS observed_at,
         kind AS type,
         CASE WHEN kind = 'weight' AND tw IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract(j, '$.body.weightKg')::DOUBLE END AS weight_kg,
         CASE WHEN kind = 'bloodPressure' AND (tp IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                   OR (tp = 'DOUBLE' AND json_extract(j, '$.body.pulse')::DOUBLE = floor(json_extract(j, '$.body.pulse')::DOUBLE)))
              THEN TRY_CAST(json_extract(j, '$.body.pulse')::DOUBLE AS INT) END AS pulse,
         CASE WHEN kind = 'bloodPressure' AND (ts_ IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                   OR (ts_ = 'DOUBLE' AND json_extract(j, '$.body.systolic')::DOUBLE = floor(json_extract(j, '$.body.systolic')::DOUBLE)))
              THEN TRY_CAST(json_extract(j, '$.body.systolic')::DOUBLE AS INT) END AS systolic,
         CASE WHEN kind = 'bloodPressure' AND (tdi IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                   OR (tdi = 'DOUBLE' AND json_extract(j, '$.body.diastolic')::DOUBLE = floor(json_extract(j, '$.body.diastolic')::DOUBLE)))
              THEN TRY_CAST(json_extract(j, '$.body.diastolic')::DOUBLE AS INT) END AS diastolic
  FROM f
  WHERE td = 'VARCHAR' AND tt = 'VARCHAR' AND tk = 'VARCHAR' AND kind IN ('weight', 'bloodPressure')
    AND regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
    AND try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
)
SELECT * FROM obs
