WITH latest AS (
  SELECT * FROM dine_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT o.id, customer_id, waiter_id, o.event_date, count(l.id) AS line_count,
  sum(quantity)::BIGINT AS quantity
FROM latest o LEFT JOIN order_items l ON order_id = o.id
GROUP BY ALL
