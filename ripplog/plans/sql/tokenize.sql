-- Tokens of the text-lines topic with their source position.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM topic_records WHERE topic = 'text-lines'
), a AS (
  SELECT partition, "offset",
         list_filter(regexp_split_to_array(lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                                           '[\t\n\x0B\f\r .?!;:/,"-]+'), lambda x: x <> '') AS ws
  FROM r
)
SELECT partition, "offset", generate_subscripts(ws, 1)::INT AS position, unnest(ws) AS word FROM a
