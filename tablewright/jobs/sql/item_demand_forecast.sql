WITH demand AS (
  SELECT item_id, event_date - DATE '2024-01-01' AS n, sum(quantity) AS quantity
  FROM (SELECT DISTINCT ON (id) * FROM order_items WHERE item_id IS NOT NULL AND quantity > 0)
  GROUP BY ALL
), grid AS (
  SELECT * FROM (SELECT DISTINCT item_id FROM demand WHERE n BETWEEN 0 AND 83), range(91) t(n)
), fits AS (
  SELECT item_id, regr_intercept(coalesce(quantity, 0), n) FILTER (n < 84) AS a,
         regr_slope(coalesce(quantity, 0), n) FILTER (n < 84) AS b, 7 * (a + 87 * b) AS week_total,
         coalesce(sum(quantity) FILTER (n >= 84), 0)::BIGINT AS actual
  FROM grid LEFT JOIN demand USING (item_id, n)
  GROUP BY item_id
)
SELECT item_id, if(abs(a) < 1e-9, 0, a) AS intercept, if(abs(b) < 1e-9, 0, b) AS slope,
       if(abs(week_total) < 1e-9, 0, week_total) AS forecast, actual
FROM fits
