SELECT * FROM order_items WHERE event_date >= '2024-01-15' AND (quantity IS NULL OR quantity > 0)
