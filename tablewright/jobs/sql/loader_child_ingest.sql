WITH loads AS (
  SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body,
         CASE WHEN regexp_full_match(load_id, '[0-9]+(\.[0-9]+)?')
              THEN epoch_ms((TRY_CAST(load_id AS DECIMAL(14, 3)) * 1000)::BIGINT) END AS load_time
  FROM loader_rows
)
SELECT c.row_id, c.table_name, c.parent_id, c.list_idx,
       if(json_type(c.body, '$.value') = 'VARCHAR', c.body ->> '$.value', NULL) AS element,
       p.load_time
FROM loads c JOIN loads p ON c.parent_id = p.row_id
WHERE p.load_time >= '2024-01-01' AND p.load_time < '2024-04-01'
