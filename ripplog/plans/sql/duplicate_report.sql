-- Message ids delivered more than once.
SELECT message_id, count(*)::BIGINT AS deliveries FROM consumer_deliveries
WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) >= 2
