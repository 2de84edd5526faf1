-- Billing per hospital: monitored seconds, patients and devices.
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
), cut AS (
  SELECT iv.patient_id, iv.device_id, epoch_us(iv.installed_at) AS s,
         epoch_us(least(coalesce(iv.closed_at, cutoff.as_of), cutoff.as_of)) AS e
  FROM iv, cutoff WHERE iv.installed_at <= cutoff.as_of
), sw AS (
  SELECT *, max(e) OVER (PARTITION BY patient_id ORDER BY s, e, device_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM cut
), mt AS (
  SELECT patient_id, (sum(greatest(e - greatest(s, coalesce(reach, s)), 0)) // 1000000)::BIGINT AS seconds,
         count(DISTINCT device_id)::BIGINT AS devices
  FROM sw GROUP BY patient_id
), hp AS (
  SELECT mt.*, p.hospital_id FROM mt LEFT JOIN patients p USING (patient_id)
), dv AS (
  SELECT p.hospital_id, count(DISTINCT iv.device_id)::BIGINT AS devices
  FROM iv LEFT JOIN patients p USING (patient_id) WHERE iv.patient_id IN (SELECT patient_id FROM mt) GROUP BY ALL
)
SELECT hp.hospital_id, sum(seconds)::BIGINT AS seconds, count(*)::BIGINT AS patients, any_value(dv.devices) AS devices
FROM hp LEFT JOIN dv ON hp.hospital_id IS NOT DISTINCT FROM dv.hospital_id GROUP BY hp.hospital_id
