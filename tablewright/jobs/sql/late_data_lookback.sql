SELECT event_date, waiter_id, count(DISTINCT id) AS order_count, run_date
FROM (
  SELECT *, least(greatest(event_date + 3, DATE '2024-03-28'), DATE '2024-04-01') AS run_date
  FROM dine_orders WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'
)
WHERE loaded_at < run_date
GROUP BY ALL
