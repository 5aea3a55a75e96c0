SELECT event_date, item_id, sum(quantity)::BIGINT AS quantity
FROM order_items
WHERE event_date BETWEEN '2024-02-01' AND '2024-02-29' AND quantity >= 1
GROUP BY event_date, item_id
ORDER BY 3 DESC, event_date, item_id NULLS LAST
LIMIT 1000
