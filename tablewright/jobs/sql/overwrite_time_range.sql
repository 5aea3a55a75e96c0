WITH latest_orders AS (
  SELECT DISTINCT ON (id) * FROM dine_orders ORDER BY id, loaded_at DESC
)
SELECT * FROM dine_orders
WHERE loaded_at < '2024-03-01'
  AND (start_ts IS NULL OR start_ts < epoch(TIMESTAMP '2024-02-10')
       OR start_ts >= epoch(TIMESTAMP '2024-03-05 12:00'))
UNION ALL
SELECT * FROM latest_orders
WHERE start_ts >= epoch(TIMESTAMP '2024-02-10') AND start_ts < epoch(TIMESTAMP '2024-03-05 12:00')
  AND epoch_ms(start_ts * 1000)::DATE <> '2024-02-14'
