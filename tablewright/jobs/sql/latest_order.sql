SELECT id, customer_id, start_ts, end_ts, event_date
FROM dine_orders
ORDER BY event_date DESC, start_ts DESC NULLS LAST, id DESC, loaded_at DESC
LIMIT 1
