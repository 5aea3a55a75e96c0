WITH records AS (
  SELECT folder, [
    nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
    FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
  ] AS field
  FROM csv_lines WHERE line_no > 1
), customers AS (
  SELECT DISTINCT customer_id, zip
  FROM (SELECT DISTINCT customer_id FROM dine_orders WHERE customer_id > 0)
  LEFT JOIN customer_details ON customer_no = customer_id
), duties AS (
  SELECT DISTINCT waiter_id, event_date FROM dine_orders
  WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'
)
SELECT waiter_id, field[2] AS waiter_name, 1 AS flag, event_date
FROM duties
JOIN customers ON customer_id = waiter_id
JOIN records ON folder = 'waiter_names' AND TRY_CAST(field[1] AS BIGINT) = waiter_id
