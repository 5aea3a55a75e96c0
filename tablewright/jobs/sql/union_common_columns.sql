WITH stacked AS (
  SELECT product_id, customer_id FROM purchases
  UNION ALL
  SELECT product_id, customer_id FROM product_usage
)
SELECT 'all' AS union_mode, product_id, customer_id, count(*) AS copies FROM stacked GROUP BY ALL
UNION ALL SELECT DISTINCT 'distinct', product_id, customer_id, 1 FROM stacked
UNION ALL SELECT 'disabled', product_id, customer_id, count(*) FROM purchases GROUP BY ALL
