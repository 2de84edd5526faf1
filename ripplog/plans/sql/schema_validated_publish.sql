-- Whether every user-profiles record conforms to its registered schema version.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset",
         CASE WHEN json_valid(value) THEN value::JSON END AS j,
         TRY_CAST(list_filter(headers, lambda h: h.key = 'schema-id')[1].value AS INT) AS schema_id
  FROM topic_records WHERE topic = 'user-profiles'
), req AS (
  SELECT schema_id, field, type FROM schema_fields WHERE NOT has_default
), ids AS (
  SELECT DISTINCT schema_id FROM schema_fields
), chk AS (
  SELECT r.partition, r."offset", r.schema_id,
         r.schema_id IN (SELECT schema_id FROM ids) AND coalesce(json_type(r.j) = 'OBJECT', false) AND NOT EXISTS (
           SELECT 1 FROM req WHERE req.schema_id = r.schema_id AND NOT coalesce(CASE
             WHEN req.type IN ('int', 'long') THEN json_type(r.j, '$.' || req.field) IN ('BIGINT', 'UBIGINT')
                  OR (json_type(r.j, '$.' || req.field) = 'DOUBLE'
                      AND json_extract(r.j, '$.' || req.field)::DOUBLE = floor(json_extract(r.j, '$.' || req.field)::DOUBLE))
             WHEN req.type IN ('float', 'double') THEN json_type(r.j, '$.' || req.field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             WHEN req.type = 'string' THEN json_type(r.j, '$.' || req.field) = 'VARCHAR'
             WHEN req.type = '["null","string"]' THEN json_type(r.j, '$.' || req.field) IN ('VARCHAR', 'NULL')
             WHEN req.type = 'boolean' THEN json_type(r.j, '$.' || req.field) = 'BOOLEAN'
             ELSE false END, false)) AS ok
  FROM r
)
SELECT partition, "offset", schema_id, coalesce(ok, false) AS ok FROM chk
