WITH lines AS (
  FROM order_items
  WHERE loaded_at < TIMESTAMP '2024-03-01' AND event_date BETWEEN '2024-02-10' AND '2024-02-29'
), orders AS (
  FROM dine_orders WHERE loaded_at < TIMESTAMP '2024-03-01'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), results(model_name, audit_name, audited_rows, violations) AS (
  SELECT 'lines', 'unique_id', count(*), count(*) - count(DISTINCT id) FROM lines
  UNION ALL
  SELECT 'lines', 'not_null', count(*), count(*) - count(item_id) FROM lines
  UNION ALL
  SELECT 'lines', 'known_order', count(*), count(order_id) - count(orders.id)
  FROM lines LEFT JOIN orders ON orders.id = order_id
  UNION ALL
  SELECT 'orders', 'unique_id', count(*), count(*) - count(DISTINCT id) FROM orders
  UNION ALL
  SELECT 'orders', 'not_null', count(*), count(*) - count(customer_id) FROM orders
  UNION ALL
  SELECT 'customers', 'unique_id', count(*), count(*) - count(DISTINCT id) FROM customer_details
)
SELECT *, violations = 0 AS passed FROM results
