WITH statuses AS (
  SELECT DISTINCT ON (customer_id) * FROM marketing_extracts
  ORDER BY customer_id, updated_at DESC, extracted_at
), latest_orders AS (
  SELECT DISTINCT ON (id) * FROM dine_orders ORDER BY id, loaded_at DESC
)
SELECT l.id, order_id, item_id, quantity, o.customer_id AS order_customer_id,
       o.waiter_id AS order_waiter_id, o.start_ts AS order_start_ts, o.end_ts AS order_end_ts,
       o.event_date AS order_event_date, s.status AS customer_status,
       s.updated_at AS customer_updated_at
FROM order_items l
LEFT JOIN latest_orders o ON o.id = l.order_id
LEFT JOIN statuses s ON s.customer_id = o.customer_id
