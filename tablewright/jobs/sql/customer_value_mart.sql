WITH amounts AS (
  SELECT order_id AS id, sum(quantity * price) AS amount
  FROM (SELECT DISTINCT * FROM order_items) line
  JOIN menu_days menu ON menu.id = line.item_id AND menu.event_date = line.event_date
  GROUP BY ALL
), orders AS (
  FROM dine_orders LEFT JOIN amounts USING (id)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT customer_no AS customer_id, min(event_date) AS first_order,
       max(event_date) AS most_recent_order, nullif(count(id), 0) AS number_of_orders,
       sum(amount) AS lifetime_value
FROM (SELECT DISTINCT customer_no FROM customer_details WHERE customer_no IS NOT NULL)
LEFT JOIN orders ON customer_id = customer_no
GROUP BY customer_no
