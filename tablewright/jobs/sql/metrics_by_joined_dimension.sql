WITH statuses AS (
  SELECT DISTINCT ON (customer_id) * FROM marketing_extracts
  ORDER BY customer_id, updated_at DESC, extracted_at
), latest_orders AS (
  SELECT DISTINCT ON (id) * FROM dine_orders ORDER BY id, loaded_at DESC
), by_orders AS (
  SELECT status, count(*) AS total_orders
  FROM latest_orders LEFT JOIN statuses USING (customer_id)
  WHERE event_date BETWEEN '2024-02-01' AND '2024-03-31'
  GROUP BY status
), by_lines AS (
  SELECT status, sum(quantity)::BIGINT AS total_ordered_items
  FROM order_items l
  LEFT JOIN latest_orders o ON o.id = l.order_id
  LEFT JOIN statuses USING (customer_id)
  WHERE l.event_date BETWEEN '2024-02-01' AND '2024-03-31'
  GROUP BY status
)
SELECT coalesce(o.status, l.status) AS status, total_orders, total_ordered_items,
       total_ordered_items / total_orders AS items_per_order
FROM by_orders o FULL JOIN by_lines l ON o.status IS NOT DISTINCT FROM l.status
