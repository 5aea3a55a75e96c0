WITH statuses AS (
  SELECT DISTINCT ON (customer_id) * FROM marketing_extracts
  ORDER BY customer_id, updated_at DESC, extracted_at
), order_days AS (
  SELECT event_date, count(*) AS total_orders,
         count(*) FILTER (translate(status, 'active', 'ACTIVE') = 'ACTIVE')
           AS total_orders_from_active_customers
  FROM dine_orders LEFT JOIN statuses USING (customer_id)
  GROUP BY event_date
), line_days AS (
  SELECT event_date, sum(quantity)::BIGINT AS total_ordered_items FROM order_items GROUP BY ALL
)
SELECT *, total_ordered_items / total_orders AS items_per_order
FROM order_days FULL JOIN line_days USING (event_date)
