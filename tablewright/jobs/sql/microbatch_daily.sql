WITH seen AS (
  SELECT DISTINCT epoch_ms(start_ts * 1000)::DATE AS batch_date, id FROM dine_orders
)
SELECT batch_date, o.id AS order_id, count(l.id) AS line_count, sum(quantity)::BIGINT AS quantity
FROM seen o LEFT JOIN order_items l ON l.order_id = o.id AND l.event_date = batch_date
WHERE batch_date BETWEEN '2024-01-01' AND '2024-03-31'
GROUP BY batch_date, o.id
