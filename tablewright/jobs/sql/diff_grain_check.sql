WITH sides AS (
  SELECT 'source' AS side, * FROM order_items
  UNION ALL
  SELECT DISTINCT 'target', * FROM order_items
), counts AS (
  SELECT side, 'id' AS key_columns, count(*) AS row_count, count(DISTINCT [id]) AS distinct_keys,
         count(*) FILTER (id IS NULL) AS null_key_rows
  FROM sides GROUP BY side
  UNION ALL
  SELECT side, 'order_id,item_id', count(*), count(DISTINCT [order_id, item_id]),
         count(*) FILTER (order_id IS NULL OR item_id IS NULL)
  FROM sides GROUP BY side
)
SELECT *, row_count = distinct_keys AND null_key_rows = 0 AS is_sound FROM counts
