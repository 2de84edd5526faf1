-- Installed devices silent for more than two hours.
WITH ir AS (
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
), installed AS (
  SELECT device_id, patient_id, installed_at FROM iv, cutoff
  WHERE installed_at <= as_of AND (closed_at IS NULL OR closed_at > as_of)
), beats AS (
  SELECT key AS device_id, max(timestamp)::TIMESTAMP AS last_seen FROM topic_records
  WHERE topic = 'device-heartbeat' AND key IS NOT NULL GROUP BY 1
), s AS (
  SELECT i.*, last_seen, epoch_us((SELECT max(last_seen) FROM beats)) - epoch_us(greatest(last_seen, installed_at)) AS us
  FROM installed i LEFT JOIN beats USING (device_id)
)
SELECT device_id, patient_id, hospital_id, installed_at, last_seen, (us // 1000000)::BIGINT AS silent_s,
       CASE WHEN us > 3 * 3600000000 THEN 'failure' ELSE 'warning' END AS level
FROM s LEFT JOIN patients USING (patient_id) WHERE us > 2 * 3600000000
