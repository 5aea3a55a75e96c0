WITH priced AS (
  SELECT o.customer_id, o.waiter_id, o.event_date, l.quantity * m.price AS worth
  FROM dine_orders o
  LEFT JOIN order_items l ON l.order_id = o.id AND l.event_date = o.event_date
  LEFT JOIN menu_days m ON m.id = l.item_id AND m.event_date = l.event_date
  WHERE o.event_date BETWEEN '2024-01-01' AND '2024-03-31'
), extracts AS (
  SELECT DISTINCT ON (customer_id, extracted_at) * FROM marketing_extracts
  ORDER BY customer_id, extracted_at, updated_at DESC
), versions AS (
  SELECT customer_id, status, updated_at,
         if(row_number() OVER w = 1, TIMESTAMP '1970-01-01', updated_at) AS valid_from,
         lead(updated_at) OVER w AS valid_to
  FROM extracts e
  WHERE NOT EXISTS (
    SELECT 1 FROM extracts p
    WHERE p.customer_id = e.customer_id AND p.extracted_at < e.extracted_at
      AND p.updated_at >= e.updated_at
  )
  WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
), records AS (
  SELECT folder, [
    nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
    FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
  ] AS field
  FROM csv_lines WHERE line_no > 1
), quarter_orders AS (
  SELECT * FROM dine_orders WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'
), customers AS (
  SELECT DISTINCT o.customer_id, v.status, d.zip
  FROM (SELECT DISTINCT customer_id FROM quarter_orders WHERE customer_id > 0) o
  LEFT JOIN (SELECT * FROM versions WHERE valid_to IS NULL AND customer_id <> 100) v
    ON v.customer_id = o.customer_id
  LEFT JOIN customer_details d ON d.customer_no = o.customer_id
), lifetimes AS (
  SELECT DATE '2024-04-01' - min(event_date) AS day_count,
         sum(coalesce(worth, 0) * (DATE '2024-04-01' - event_date)) AS summed_balances
  FROM priced WHERE customer_id IS NOT NULL GROUP BY customer_id
), best_waiters AS (
  SELECT waiter_id, sum(worth) AS revenue
  FROM priced WHERE event_date = (SELECT max(event_date) FROM priced)
  GROUP BY waiter_id ORDER BY round(revenue, 4) DESC NULLS LAST, waiter_id NULLS LAST LIMIT 10
), waiters AS (
  SELECT field[1]::BIGINT AS waiter_id FROM records WHERE folder = 'waiter_names'
)
SELECT 'orders' AS model_name, count(*) AS row_count, NULL::DOUBLE AS revenue_total
FROM quarter_orders
UNION ALL SELECT 'order_lines', count(*), NULL FROM order_items
  WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'
UNION ALL SELECT 'menu', count(*), NULL FROM menu_days
  WHERE event_date BETWEEN '2024-01-01' AND '2024-03-31'
UNION ALL SELECT 'waiter_names', count(*), NULL FROM waiters
UNION ALL SELECT 'marketing_history', count(*), NULL FROM versions
UNION ALL SELECT 'customer_dimension', count(*), NULL FROM customers
UNION ALL SELECT 'active_customers', count(*), NULL FROM customers WHERE status = 'active'
UNION ALL SELECT 'customer_revenue_by_day', count(DISTINCT (customer_id, event_date)), sum(worth)
  FROM priced
UNION ALL SELECT 'waiter_revenue_by_day', count(DISTINCT (waiter_id, event_date)), sum(worth)
  FROM priced
UNION ALL SELECT 'customer_revenue_lifetime', coalesce(sum(day_count), 0)::BIGINT,
  sum(summed_balances) FROM lifetimes
UNION ALL SELECT 'waiter_as_customer_by_day', count(*), NULL
  FROM (SELECT DISTINCT waiter_id, event_date FROM quarter_orders)
  JOIN waiters USING (waiter_id) JOIN customers ON customer_id = waiter_id
UNION ALL SELECT 'top_waiters', count(*), sum(revenue) FROM best_waiters
UNION ALL SELECT 'latest_order', least(count(*), 1), NULL FROM quarter_orders
UNION ALL SELECT 'count_customers_active', 1, NULL
UNION ALL SELECT 'count_customers_inactive', 1, NULL
