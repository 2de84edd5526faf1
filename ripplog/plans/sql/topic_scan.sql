-- user-events and global-events from the earliest offset.
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, key, value
FROM topic_records WHERE topic IN ('user-events', 'global-events')
