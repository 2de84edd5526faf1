-- Word counts of the text-lines topic.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") value FROM topic_records WHERE topic = 'text-lines'
), t AS (
  SELECT unnest(regexp_split_to_array(lower(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                                      '[\t\n\x0B\f\r .?!;:/,"-]+')) AS word
  FROM r
)
SELECT word, count(*)::BIGINT AS count FROM t WHERE word <> '' GROUP BY word
