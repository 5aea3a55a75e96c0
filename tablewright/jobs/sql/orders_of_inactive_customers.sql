SELECT * FROM dine_orders
WHERE customer_id IN (SELECT customer_id FROM marketing_extracts WHERE status = 'inactive')
