-- Per run, messages handled by both workers.
SELECT run, message_id FROM consumer_deliveries WHERE message_id IS NOT NULL
GROUP BY run, message_id HAVING bool_or(worker = 'worker-a') AND bool_or(worker = 'worker-b')
