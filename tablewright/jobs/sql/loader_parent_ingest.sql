WITH loads AS (
  SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body,
         CASE WHEN regexp_full_match(load_id, '[0-9]+(\.[0-9]+)?')
              THEN epoch_ms((TRY_CAST(load_id AS DECIMAL(14, 3)) * 1000)::BIGINT) END AS load_time
  FROM loader_rows
)
SELECT row_id,
       if(json_type(body, '$.id') LIKE '%INT', body ->> '$.id', NULL)::BIGINT AS dish_id,
       if(json_type(body, '$.name') = 'VARCHAR', body ->> '$.name', NULL) AS dish_name,
       if(json_type(body, '$.details.preparation') = 'VARCHAR',
          body ->> '$.details.preparation', NULL) AS preparation,
       if(json_type(body, '$.details.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          body ->> '$.details.price', NULL)::DOUBLE AS price,
       if(json_type(body, '$.details.spicy') = 'BOOLEAN',
          body ->> '$.details.spicy', NULL)::BOOLEAN AS spicy,
       load_time
FROM loads
WHERE table_name = 'dishes' AND load_time >= '2024-01-01' AND load_time < '2024-04-01'
