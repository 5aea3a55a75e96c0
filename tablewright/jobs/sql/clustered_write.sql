SELECT date_trunc('month', event_date)::DATE AS event_month, item_id, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity
FROM order_items
GROUP BY ALL
