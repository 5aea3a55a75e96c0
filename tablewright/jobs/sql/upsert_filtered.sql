WITH stored_orders AS (
  SELECT DISTINCT ON (id) * FROM dine_orders WHERE loaded_at < '2024-03-01'
  ORDER BY id, loaded_at DESC
), batch AS (
  SELECT DISTINCT ON (id) * FROM dine_orders WHERE loaded_at >= '2024-03-01'
  ORDER BY id, loaded_at DESC
)
SELECT * FROM stored_orders WHERE NOT (event_date > '2024-02-23' AND id IN (SELECT id FROM batch))
UNION ALL
SELECT * FROM batch
