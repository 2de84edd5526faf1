-- Every record of the log once, with its UTC day.
SELECT DISTINCT timestamp::DATE AS day, topic, partition, "offset", timestamp, key, value, headers, producer_id, marker
FROM topic_records
