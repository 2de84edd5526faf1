-- Running count of each word after every occurrence.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, value FROM topic_records WHERE topic = 'text-lines'
), a AS (
  SELECT partition, "offset", timestamp,
         list_filter(regexp_split_to_array(lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                                           '[\t\n\x0B\f\r .?!;:/,"-]+'), lambda x: x <> '') AS ws
  FROM r
), t AS (
  SELECT partition, "offset", timestamp, generate_subscripts(ws, 1)::INT AS position, unnest(ws) AS word FROM a
)
SELECT partition, "offset", position, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", position) AS VARCHAR) AS value
FROM t
