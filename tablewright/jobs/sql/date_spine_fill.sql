WITH steps(step_unit, step) AS (
  VALUES ('day', INTERVAL 1 DAY), ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH),
         ('quarter', INTERVAL 3 MONTH), ('year', INTERVAL 1 YEAR)
), grid AS (
  SELECT step_unit, (DATE '2023-12-31' + step * n)::DATE AS spine_date,
         DATE '2023-12-31' + step * (n + 1) AS next_date, product_id
  FROM steps, range(100) t(n), (SELECT DISTINCT product_id FROM purchases)
  WHERE spine_date <= '2024-03-31'
)
SELECT step_unit, spine_date, g.product_id, count(transaction_id) AS purchase_count
FROM grid g
LEFT JOIN purchases p
  ON p.product_id = g.product_id
 AND transaction_timestamp >= spine_date AND transaction_timestamp < next_date
GROUP BY ALL
