WITH statuses AS (
  SELECT DISTINCT ON (customer_id) * FROM marketing_extracts
  ORDER BY customer_id, updated_at DESC, extracted_at
), customers AS (
  SELECT DISTINCT o.customer_id, s.status, d.zip
  FROM (SELECT DISTINCT customer_id FROM dine_orders WHERE customer_id > 0) o
  LEFT JOIN statuses s ON s.customer_id = o.customer_id AND s.customer_id <> 100
  LEFT JOIN customer_details d ON d.customer_no = o.customer_id
)
SELECT customer_id, zip FROM customers WHERE status = 'active'
