-- PROCESS the first delivery of every message id, SKIP the rest (empty ledger).
WITH d AS (
  SELECT DISTINCT ON (run, worker, arrived_at, partition, "offset") run, worker, arrived_at, partition, "offset", message_id
  FROM consumer_deliveries WHERE message_id IS NOT NULL
)
SELECT run, worker, arrived_at, partition, "offset", message_id,
       CASE WHEN row_number() OVER (PARTITION BY message_id ORDER BY arrived_at, run, worker, partition, "offset") = 1
            THEN 'PROCESS' ELSE 'SKIP' END AS action
FROM d
