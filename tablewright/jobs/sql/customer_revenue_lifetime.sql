WITH priced AS (
  SELECT o.customer_id, o.waiter_id, o.event_date, l.quantity * m.price AS worth
  FROM dine_orders o
  LEFT JOIN order_items l ON l.order_id = o.id AND l.event_date = o.event_date
  LEFT JOIN menu_days m ON m.id = l.item_id AND m.event_date = l.event_date
  WHERE o.event_date BETWEEN '2024-01-01' AND '2024-03-31'
), days AS (
  SELECT DATE '2024-01-01' + n::INT AS day FROM range(91) t(n)
)
SELECT customer_id, day AS event_date, coalesce(sum(worth), 0) AS revenue
FROM priced JOIN days ON priced.event_date <= day
WHERE customer_id IS NOT NULL
GROUP BY customer_id, day
