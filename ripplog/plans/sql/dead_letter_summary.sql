-- Dead letters per topic and reason for device-event and payments.
WITH d AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM topic_records WHERE topic = 'device-event'
), p AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM topic_records WHERE topic = 'payments'
), dl AS (
  SELECT 'device-event' AS topic, r.timestamp,
    CASE WHEN r.value IS NULL THEN NULL
         WHEN NOT coalesce(json_type(r.j) = 'OBJECT', false) THEN 'not_json'
         WHEN NOT coalesce(json_type(r.j, '$.header.deviceId') = 'VARCHAR'
                           AND json_type(r.j, '$.header.observedAt') = 'VARCHAR'
                           AND regexp_full_match(json_extract_string(r.j, '$.header.observedAt'),
                                                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                           AND try_strptime(substr(json_extract_string(r.j, '$.header.observedAt'), 1, 19),
                                            '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false) THEN 'bad_header'
         WHEN NOT coalesce(json_type(r.j, '$.header.type') = 'VARCHAR'
                           AND json_extract_string(r.j, '$.header.type') IN ('weight', 'bloodPressure'), false)
           THEN 'unknown_type'
    END AS reason
  FROM d AS r
  UNION ALL
  SELECT 'payments', r.timestamp,
    CASE WHEN r.value IS NULL THEN 'null_value'
         WHEN NOT coalesce(json_type(r.j) = 'OBJECT', false) THEN 'unparseable'
         WHEN NOT coalesce(json_type(r.j, '$.paymentId') = 'VARCHAR'
                           AND json_type(r.j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
           THEN 'missing_field'
    END
  FROM p AS r
)
SELECT topic, reason, count(*)::BIGINT AS records, min(timestamp) AS first_seen FROM dl WHERE reason IS NOT NULL GROUP BY ALL
