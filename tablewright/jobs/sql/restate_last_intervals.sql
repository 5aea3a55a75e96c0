SELECT event_date, waiter_id, count(DISTINCT id) AS order_count,
       if(event_date < '2024-03-18', DATE '2024-03-25', DATE '2024-04-01') AS run_date
FROM dine_orders
WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'
  AND (event_date >= '2024-03-18' OR loaded_at < '2024-03-25')
GROUP BY event_date, waiter_id
