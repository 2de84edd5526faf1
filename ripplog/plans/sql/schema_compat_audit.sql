-- The candidate (id int, name string, age int; no defaults) checked BACKWARD against every user-profile version.
WITH cand(subject, field, type) AS (
  VALUES ('user-profiles-value', 'id', 'int'), ('user-profiles-value', 'name', 'string'), ('user-profiles-value', 'age', 'int')
), v AS (
  SELECT DISTINCT subject, version, schema_id FROM schema_fields WHERE subject = 'user-profiles-value'
), chk AS (
  SELECT v.subject, v.version, c.field, f.type AS wtype, c.type AS rtype
  FROM v JOIN cand c ON c.subject = v.subject
  LEFT JOIN schema_fields f ON f.subject = v.subject AND f.version = v.version AND f.field = c.field
), bad AS (
  SELECT subject, version, field FROM chk
  WHERE wtype IS NULL
     OR NOT (wtype = rtype
             OR (wtype = 'int' AND rtype IN ('long', 'float', 'double'))
             OR (wtype = 'long' AND rtype IN ('float', 'double'))
             OR (wtype = 'float' AND rtype = 'double'))
), n AS (
  SELECT TRY_CAST(list_filter(headers, lambda h: h.key = 'schema-id')[1].value AS INT) AS schema_id, count(*) AS records
  FROM (SELECT DISTINCT ON (partition, "offset") * FROM topic_records WHERE topic = 'user-profiles') GROUP BY 1
)
SELECT v.subject, v.version, coalesce(string_agg(b.field, ',' ORDER BY b.field), '') = '' AS compatible,
       coalesce(string_agg(b.field, ',' ORDER BY b.field), '') AS bad_fields, coalesce(any_value(n.records), 0)::BIGINT AS records
FROM v LEFT JOIN bad b ON b.subject = v.subject AND b.version = v.version
LEFT JOIN n ON n.schema_id = v.schema_id
GROUP BY v.subject, v.version
