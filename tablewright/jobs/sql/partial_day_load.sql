SELECT event_date, waiter_id, count(DISTINCT id) AS order_count, run_time::DATE AS run_date
FROM (
  SELECT *, if(event_date < '2024-03-20', '2024-03-20 15:00', '2024-03-31 15:00')::TIMESTAMP run_time
  FROM dine_orders WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'
)
WHERE loaded_at < run_time
GROUP BY ALL
