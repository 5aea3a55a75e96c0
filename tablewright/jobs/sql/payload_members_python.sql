WITH payloads AS (
  SELECT table_name, row_id, payload, json_valid(payload) AS is_valid
  FROM loader_rows WHERE payload IS NOT NULL
), members AS (
  SELECT table_name, row_id, regexp_replace(fullkey, '\[\d+\]', '[*]', 'g') AS path,
    CASE type
      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END AS json_type
  FROM payloads, json_tree(if(is_valid, payload, NULL))
  UNION ALL
  SELECT table_name, row_id, '$', 'malformed' FROM payloads WHERE NOT is_valid
)
SELECT table_name, path, json_type, count(*) AS value_count, min(row_id) AS example_row
FROM members
GROUP BY ALL
