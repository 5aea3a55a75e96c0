WITH latest_orders AS (
  SELECT DISTINCT ON (id) * FROM dine_orders ORDER BY id, loaded_at DESC
)
SELECT id, customer_id, event_date, lag(event_date) OVER w AS previous_date,
       lead(event_date) OVER w AS next_date, first_value(waiter_id) OVER w AS first_waiter_id,
       first_value(waiter_id IGNORE NULLS) OVER w AS first_known_waiter_id
FROM latest_orders
WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY event_date, id)
