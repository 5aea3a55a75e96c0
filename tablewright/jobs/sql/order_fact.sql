WITH records AS (
  SELECT folder, [
    nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
    FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
  ] AS field
  FROM csv_lines WHERE line_no > 1
), tickets AS (
  SELECT l.*, field[4] AS price
  FROM order_item_details l JOIN records ON folder = 'menu_items' AND field[1] = l.item_id
  WHERE order_ds BETWEEN '2022-06-01' AND '2024-03-31'
)
SELECT id AS order_id, customer_id, order_ds,
       coalesce(sum(price::DECIMAL(12, 2) * quantity), 0)::DECIMAL(12, 2) AS order_total,
       round(order_total * 0.1, 2)::DECIMAL(12, 2) AS order_tax,
       (order_total + order_tax)::DECIMAL(12, 2) AS charge_total
FROM tickets
GROUP BY id, customer_id, order_ds
