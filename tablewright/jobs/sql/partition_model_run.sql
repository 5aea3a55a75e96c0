WITH delivered AS (
  SELECT *, DATE '2024-01-01' + ((loaded_at::DATE - DATE '2024-01-01') // 15 * 15)::INT AS batch
  FROM dine_orders WHERE loaded_at < TIMESTAMP '2024-04-11'
), last_touches AS (
  SELECT event_date, max(batch) AS batch_start
  FROM delivered WHERE loaded_at >= TIMESTAMP '2024-01-01' GROUP BY ALL
), orders AS (
  FROM delivered QUALIFY row_number() OVER (PARTITION BY event_date, id ORDER BY loaded_at DESC) = 1
)
SELECT event_date, customer_id, count(*) AS order_count, batch_start
FROM orders JOIN last_touches USING (event_date)
GROUP BY ALL
