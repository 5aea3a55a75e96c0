WITH stages(stage, first_day, last_day, seen_before) AS (
  VALUES ('production', DATE '2024-01-01', DATE '2024-03-31', TIMESTAMP '2024-04-01'),
         ('development', DATE '2024-03-25', DATE '2024-03-31', TIMESTAMP '2024-04-03'),
         ('promoted', DATE '2024-03-25', DATE '2024-03-31', TIMESTAMP '2024-04-03'),
         ('promoted', DATE '2024-01-01', DATE '2024-03-24', TIMESTAMP 'infinity')
), lines AS (
  FROM order_items
  JOIN stages ON event_date BETWEEN first_day AND last_day AND loaded_at < seen_before
  WHERE stage = 'production' OR quantity > 0
), orders AS (
  FROM dine_orders
  JOIN stages ON event_date BETWEEN first_day AND last_day AND loaded_at < seen_before
)
SELECT stage, 'lines' AS model_name, event_date, count(*) AS row_count,
       sum(quantity)::BIGINT AS total
FROM lines GROUP BY ALL
UNION ALL
SELECT stage, 'item_days', event_date, count(DISTINCT [item_id]), sum(quantity)::BIGINT
FROM lines GROUP BY ALL
UNION ALL
SELECT stage, 'orders', event_date, count(*),
       sum(if(stage = 'production', NULL, end_ts - start_ts))::BIGINT
FROM orders GROUP BY ALL
UNION ALL
SELECT unnest(['production', 'development', 'promoted']), *
FROM (
  SELECT 'waiter_days', event_date, count(DISTINCT [waiter_id]), count(*)
  FROM orders WHERE stage = 'production' GROUP BY ALL
)
