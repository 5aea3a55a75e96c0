WITH lines AS (
  SELECT * FROM order_items
  WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'
    AND (event_date >= '2024-03-01' OR loaded_at < '2024-03-01')
), shown(stage, model_name, event_date, quantity) AS (
  SELECT unnest(['retired', 'restored']), 'lines', event_date, quantity FROM lines
  UNION ALL
  SELECT 'retired', 'days', event_date, sum(quantity) FROM lines WHERE quantity > 0 GROUP BY ALL
  UNION ALL
  SELECT 'restored', 'item_days', event_date, sum(quantity) FROM lines GROUP BY event_date, item_id
  UNION ALL
  SELECT 'restored', 'days', event_date, sum(quantity) FROM lines GROUP BY ALL
)
SELECT stage, model_name, event_date, count(*) AS row_count, sum(quantity)::BIGINT AS quantity
FROM shown
GROUP BY ALL
