WITH after_one AS (
  SELECT waiter_id, event_date, count(*) AS order_rows, 1 AS run_no
  FROM dine_orders WHERE loaded_at < '2024-01-31 15:00' GROUP BY ALL
), after_two AS (
  SELECT * FROM after_one
  UNION ALL
  SELECT waiter_id, event_date, count(*), 2 FROM dine_orders
  WHERE loaded_at < '2024-02-29 15:00' AND event_date > ALL (SELECT event_date FROM after_one)
  GROUP BY waiter_id, event_date
)
SELECT * FROM after_two
UNION ALL
SELECT waiter_id, event_date, count(*), 3 FROM dine_orders
WHERE event_date > ALL (SELECT event_date FROM after_two)
GROUP BY waiter_id, event_date
