-- Records and key+value bytes per topic and UTC hour.
WITH r AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, timestamp, key, value FROM topic_records
)
SELECT topic, date_trunc('hour', timestamp::TIMESTAMP) AS hour, count(*)::BIGINT AS records,
       sum(coalesce(octet_length(encode(key)), 0) + coalesce(octet_length(encode(value)), 0))::BIGINT AS bytes
FROM r GROUP BY ALL
