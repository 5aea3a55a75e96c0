WITH batch AS (
  SELECT * FROM order_item_details
  WHERE quantity > 0 AND id IN (SELECT id FROM order_item_details WHERE order_ds >= '2024-03-01')
)
SELECT id, item_id, quantity, order_ds, 'stored' AS origin
FROM order_item_details
WHERE (order_ds IS NULL OR order_ds < '2024-03-01') AND id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT id, item_id, quantity, order_ds, 'batch' FROM batch
