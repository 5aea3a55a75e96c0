SELECT item_id, count(*) AS line_count, count(DISTINCT lines.event_date) AS day_count,
  sum(quantity)::BIGINT AS quantity, count(price) AS priced_count, sum(quantity * price) AS revenue
FROM order_items AS lines
LEFT JOIN menu_days AS menu ON menu.id = item_id AND menu.event_date = lines.event_date
GROUP BY item_id
