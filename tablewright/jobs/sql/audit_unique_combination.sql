SELECT order_id, item_id, event_date, count(*) AS row_count
FROM order_items
GROUP BY ALL
HAVING count(*) > 1
