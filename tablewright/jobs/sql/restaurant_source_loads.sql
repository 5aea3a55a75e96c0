WITH batches AS (
  SELECT source_name, DATE '2024-01-01' + n::INT AS batch_start,
         least(batch_start + 29, DATE '2024-03-31') AS batch_end
  FROM range(0, 91, 30) t(n), unnest(['dine_orders', 'order_items', 'menu_days']) s(source_name)
), checked AS (
  SELECT 'dine_orders' AS origin, event_date, false AS has_null, false AS is_nonpositive
  FROM dine_orders
  UNION ALL
  SELECT 'order_items', event_date, order_id IS NULL OR item_id IS NULL OR quantity IS NULL,
         quantity <= 0
  FROM order_items
  UNION ALL
  SELECT 'menu_days', event_date, item_name IS NULL OR price IS NULL, price <= 0 FROM menu_days
)
SELECT source_name, batch_start, batch_end, count(event_date) AS row_count,
       count(*) FILTER (has_null) AS null_rows, count(*) FILTER (is_nonpositive) AS nonpositive_rows
FROM batches
LEFT JOIN checked ON origin = source_name AND event_date BETWEEN batch_start AND batch_end
GROUP BY ALL
