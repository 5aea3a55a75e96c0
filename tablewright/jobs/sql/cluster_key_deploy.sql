SELECT date_trunc('month', event_date)::DATE AS event_month, item_id, count(*) AS line_count,
  sum(quantity)::BIGINT AS quantity
FROM order_items
WHERE (event_date BETWEEN '2024-01-01' AND '2024-02-29' AND loaded_at < '2024-03-01')
  OR event_date BETWEEN '2024-03-01' AND '2024-04-10'
GROUP BY ALL
