-- Console lines of the two-topic consumer.
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
       CASE topic WHEN 'user-events'
                  THEN 'Received user-events message - key: ' || coalesce(key, 'null') || ' value: ' || coalesce(value, 'null')
                  ELSE 'Received global-events message - value: ' || coalesce(value, 'null') END AS line
FROM topic_records WHERE topic IN ('user-events', 'global-events')
