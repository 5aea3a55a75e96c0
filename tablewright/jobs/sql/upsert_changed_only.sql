WITH stored_orders AS (
  SELECT DISTINCT ON (id) * FROM dine_orders WHERE loaded_at < '2024-03-01'
  ORDER BY id, loaded_at DESC
), latest_orders AS (
  SELECT DISTINCT ON (id) * FROM dine_orders ORDER BY id, loaded_at DESC
), batch AS (
  SELECT * FROM latest_orders WHERE event_date >= '2024-02-01'
)
SELECT b.* EXCLUDE (loaded_at),
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN (b.customer_id, b.waiter_id, b.start_ts, b.end_ts, b.event_date) IS DISTINCT FROM
                 (s.customer_id, s.waiter_id, s.start_ts, s.end_ts, s.event_date) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM batch b LEFT JOIN stored_orders s ON s.id = b.id
UNION ALL
SELECT * EXCLUDE (loaded_at), 'kept' FROM stored_orders WHERE id NOT IN (SELECT id FROM batch)
