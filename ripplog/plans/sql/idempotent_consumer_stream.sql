-- The first delivery of every order message id.
SELECT message_id, topic, partition, "offset", arrived_at AS first_arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, run, worker, partition, "offset") AS rn
  FROM consumer_deliveries WHERE message_id IS NOT NULL
) WHERE rn = 1
