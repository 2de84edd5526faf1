-- device-event records routed to good or device-event-dlq with a reason.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM topic_records WHERE topic = 'device-event'
), c AS (
  SELECT r.partition, r."offset", r.value,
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
  FROM r
)
SELECT partition, "offset", CASE WHEN reason IS NULL THEN 'good' ELSE 'dlq' END AS route,
       CASE WHEN reason IS NULL THEN 'device-event' ELSE 'device-event-dlq' END AS target_topic, reason, value
FROM c
