WITH RECURSIVE orders AS (
  FROM dine_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
      AND waiter_id IS NOT NULL AND start_ts IS NOT NULL
), shifts(waiter_id, shift_no, opened) AS (
  SELECT waiter_id, 1, min(start_ts) FROM orders GROUP BY waiter_id
  UNION ALL
  SELECT waiter_id, shift_no + 1, min(start_ts)
  FROM shifts JOIN orders USING (waiter_id)
  WHERE start_ts >= opened + 8 * 3600
  GROUP BY waiter_id, shift_no
)
SELECT waiter_id, shift_no, make_timestamp(opened * 1000000) AS shift_start,
       first(customer_id ORDER BY start_ts, id) AS first_customer_id, count(*) AS order_count,
       max(end_ts) AS last_end_ts
FROM shifts JOIN orders USING (waiter_id)
WHERE start_ts >= opened AND start_ts < opened + 8 * 3600
GROUP BY waiter_id, shift_no, opened
