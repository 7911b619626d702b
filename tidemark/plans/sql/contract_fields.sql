WITH latest AS (
  SELECT subject, max(version) AS version FROM feed_contracts GROUP BY subject
), f AS (
  SELECT c.subject, c.version,
         unnest(range(1::BIGINT, CAST(json_array_length(c.schema_json, '$.fields') AS BIGINT) + 1)) AS position, c.schema_json
  FROM feed_contracts c JOIN latest l USING (subject, version)
), t AS (
  SELECT subject, version, position,
         json_extract_string(schema_json, '$.fields[' || (position - 1) || '].name') AS field_name,
         json_extract(schema_json, '$.fields[' || (position - 1) || '].type') AS ty
  FROM f
), m AS (
  SELECT *, CASE
      WHEN json_type(ty) = 'ARRAY' THEN
        CASE WHEN json_extract_string(ty, '$[0]') = 'null' THEN json_extract(ty, '$[1]') ELSE json_extract(ty, '$[0]') END
      ELSE ty END AS member
  FROM t
), r AS (
  SELECT *, CASE WHEN json_type(member) = 'OBJECT' THEN json_extract_string(member, '$.logicalType')
                 ELSE json_extract_string(member, '$') END AS avro
  FROM m
)
SELECT subject, version, position::INTEGER AS position, field_name,
       CASE avro WHEN 'string' THEN 'string' WHEN 'int' THEN 'int' WHEN 'long' THEN 'bigint'
                 WHEN 'boolean' THEN 'boolean' WHEN 'double' THEN 'double' WHEN 'float' THEN 'float'
                 WHEN 'date' THEN 'date' WHEN 'timestamp-millis' THEN 'timestamp' END AS spark_type,
       true AS nullable
FROM r
