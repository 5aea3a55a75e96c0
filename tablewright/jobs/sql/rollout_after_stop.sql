WITH lines AS (
  SELECT unnest(['stopped_building', 'stopped_switching']) AS stage, 1 AS model_version, *
  FROM order_items WHERE loaded_at < '2024-04-01'
  UNION ALL
  SELECT DISTINCT 'resumed', 2, *
  FROM order_items WHERE quantity > 0 AND (loaded_at < '2024-04-01' OR event_date > '2024-03-24')
), days AS (
  SELECT stage, event_date, model_version, count(*) AS lines, count(DISTINCT [item_id]) AS items,
         sum(quantity)::BIGINT AS quantity
  FROM lines WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'
  GROUP BY ALL
)
SELECT stage, unnest(['lines', 'item_days', 'days']) AS model_name, event_date, model_version,
       unnest([lines, items, 1]) AS row_count, quantity
FROM days
