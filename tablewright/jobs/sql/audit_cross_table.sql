WITH orphans(audit_name, missing_key, event_date) AS (
  SELECT 'line_without_order', order_id, event_date
  FROM order_items l ANTI JOIN dine_orders o ON o.id = l.order_id
  UNION ALL
  SELECT 'line_off_menu', item_id, event_date
  FROM order_items l ANTI JOIN menu_days m ON m.id = l.item_id AND m.event_date = l.event_date
  UNION ALL
  SELECT 'order_without_customer', customer_id, event_date
  FROM dine_orders ANTI JOIN customer_details ON customer_no = customer_id WHERE customer_id > 0
  UNION ALL
  SELECT 'order_without_line', id, event_date
  FROM dine_orders o ANTI JOIN order_items l ON l.order_id = o.id
)
SELECT audit_name, missing_key, count(*) AS row_count, min(event_date) AS first_date
FROM orphans WHERE missing_key IS NOT NULL
GROUP BY ALL
