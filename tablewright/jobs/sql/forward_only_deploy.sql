WITH item_days AS (
  SELECT event_date, item_id, count(*) AS line_count, NULL::BIGINT AS quantity
  FROM order_items
  WHERE event_date BETWEEN '2024-01-01' AND '2024-03-10' AND loaded_at < '2024-03-15'
  GROUP BY ALL
  UNION ALL
  SELECT event_date, item_id, count(*), sum(quantity)::BIGINT
  FROM order_items
  WHERE event_date BETWEEN '2024-03-11' AND '2024-04-10' AND quantity > 0
  GROUP BY ALL
)
SELECT *, sum(line_count) OVER (PARTITION BY event_date)::BIGINT AS day_lines FROM item_days
