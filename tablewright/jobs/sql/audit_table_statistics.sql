WITH days AS (
  SELECT DATE '2024-01-01' + n::INT AS day FROM range(91) t(n)
), daily AS (
  SELECT day AS event_date, count(id) AS total, count(item_id) AS items, count(quantity) AS known,
         count(DISTINCT quantity) AS kinds, avg(quantity) AS mean, stddev_samp(quantity) AS spread
  FROM days LEFT JOIN order_items ON order_items.event_date = day
  GROUP BY day
)
SELECT event_date, 'number_of_rows' AS audit_name, total::DOUBLE AS observed, total <= 250 AS failed
  FROM daily
UNION ALL SELECT event_date, 'at_least_one', items, items = 0 AND total > 0 FROM daily
UNION ALL SELECT event_date, 'not_constant', kinds, kinds <= 1 FROM daily
UNION ALL SELECT event_date, 'not_null_proportion', known / nullif(total, 0),
  100 * known <= 99 * total FROM daily
UNION ALL SELECT event_date, 'mean_in_range', mean,
  coalesce(mean NOT BETWEEN 2.5 AND 2.75, false) FROM daily
UNION ALL SELECT event_date, 'stddev_in_range', spread,
  coalesce(spread NOT BETWEEN 1.55 AND 4.15, false) FROM daily
