-- Blood-pressure alarms in edge and level mode.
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
), ir AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM topic_records WHERE topic = 'device-installation'
), ie AS (
  SELECT partition, "offset", json_extract_string(j, '$.event') AS event, json_extract_string(j, '$.deviceId') AS device_id,
         CASE WHEN json_type(j, '$.patientId') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                OR (json_type(j, '$.patientId') = 'DOUBLE' AND json_extract(j, '$.patientId')::DOUBLE = floor(json_extract(j, '$.patientId')::DOUBLE))
              THEN TRY_CAST(json_extract(j, '$.patientId')::DOUBLE AS BIGINT) END AS patient_id,
         json_extract_string(j, '$.at') AS t
  FROM ir
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'VARCHAR' AND json_type(j, '$.deviceId') = 'VARCHAR'
    AND json_type(j, '$.at') = 'VARCHAR'
), ev AS (
  SELECT partition, "offset", event, device_id, patient_id,
         try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CAST(rpad(left(coalesce(regexp_extract(t, '\.(\d+)Z', 1), ''), 6), 6, '0') AS BIGINT)) AS happened
  FROM ie
  WHERE event IN ('installed', 'uninstalled') AND patient_id IS NOT NULL
    AND regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
    AND try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
), hs AS (
  SELECT device_id, happened, "offset", partition, CASE WHEN event = 'installed' THEN patient_id END AS holder,
         lag(CASE WHEN event = 'installed' THEN patient_id END) OVER (PARTITION BY device_id ORDER BY happened, "offset", partition) AS prev
  FROM ev
), ch AS (
  SELECT *, lead(happened) OVER (PARTITION BY device_id ORDER BY happened, "offset", partition) AS closed_at
  FROM hs WHERE holder IS DISTINCT FROM prev
), iv AS (
  SELECT device_id, holder AS patient_id, happened AS installed_at, closed_at FROM ch WHERE holder IS NOT NULL
), cutoff AS (
  SELECT max(happened) AS as_of FROM ev
), en AS (
  SELECT obs.*, iv.patient_id, p.hospital_id
  FROM obs JOIN iv ON iv.device_id = obs.device_id AND iv.installed_at <= obs.observed_at
                  AND (iv.closed_at IS NULL OR obs.observed_at < iv.closed_at)
  LEFT JOIN patients p ON p.patient_id = iv.patient_id
), bp AS (
  SELECT *, systolic > 150 OR diastolic > 100 AS high FROM en
  WHERE type = 'bloodPressure' AND systolic IS NOT NULL AND diastolic IS NOT NULL
), bpl AS (
  SELECT *, lag(high) OVER (PARTITION BY patient_id ORDER BY observed_at, partition, "offset") AS prev_high FROM bp
), alarms AS (
  SELECT 'edge' AS mode, partition, "offset", patient_id, observed_at, systolic, diastolic FROM bpl WHERE high AND NOT coalesce(prev_high, false)
  UNION ALL
  SELECT 'level', partition, "offset", patient_id, observed_at, systolic, diastolic FROM bpl WHERE high
)
SELECT * FROM alarms
