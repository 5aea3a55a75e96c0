SELECT DISTINCT ON (customer_id) * FROM dine_orders
ORDER BY customer_id, end_ts DESC NULLS LAST, id DESC, loaded_at DESC
