-- user-profiles records of every writer version read as the latest version (id long, name, email, tier).
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", value,
         TRY_CAST(list_filter(headers, lambda h: h.key = 'schema-id')[1].value AS INT) AS schema_id
  FROM topic_records WHERE topic = 'user-profiles'
), j AS (
  SELECT partition, "offset", schema_id, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM r
), w AS (
  SELECT schema_id, list(field) AS fields FROM schema_fields WHERE subject = 'user-profiles-value' GROUP BY schema_id
), rd AS (
  SELECT field, type, default_json FROM schema_fields
  WHERE subject = 'user-profiles-value' AND version = (SELECT max(version) FROM schema_fields WHERE subject = 'user-profiles-value')
)
SELECT j.partition, j."offset", j.schema_id,
       CASE WHEN list_contains(w.fields, 'id') THEN
              CASE WHEN json_type(j.j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j.j, '$.id') AS BIGINT)
                   WHEN json_type(j.j, '$.id') = 'DOUBLE' AND json_extract(j.j, '$.id')::DOUBLE = floor(json_extract(j.j, '$.id')::DOUBLE)
                     THEN TRY_CAST(json_extract(j.j, '$.id')::DOUBLE AS BIGINT) END
            ELSE TRY_CAST((SELECT default_json FROM rd WHERE field = 'id') AS BIGINT) END AS id,
       CASE WHEN list_contains(w.fields, 'name') THEN
              CASE WHEN json_type(j.j, '$.name') = 'VARCHAR' THEN json_extract_string(j.j, '$.name') END
            ELSE json_extract_string((SELECT default_json FROM rd WHERE field = 'name')::JSON, '$') END AS name,
       CASE WHEN list_contains(w.fields, 'email') THEN
              CASE WHEN json_type(j.j, '$.email') = 'VARCHAR' THEN json_extract_string(j.j, '$.email') END
            ELSE json_extract_string((SELECT default_json FROM rd WHERE field = 'email')::JSON, '$') END AS email,
       CASE WHEN list_contains(w.fields, 'tier') THEN
              CASE WHEN json_type(j.j, '$.tier') = 'VARCHAR' THEN json_extract_string(j.j, '$.tier') END
            ELSE json_extract_string((SELECT default_json FROM rd WHERE field = 'tier')::JSON, '$') END AS tier
FROM j JOIN w USING (schema_id)
WHERE json_type(j.j) = 'OBJECT'
