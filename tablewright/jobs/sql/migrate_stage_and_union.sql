SELECT DISTINCT id, customer_id, waiter_id, event_date
FROM dine_orders
WHERE loaded_at < '2024-03-01' OR event_date BETWEEN '2024-02-25' AND '2024-03-31'
