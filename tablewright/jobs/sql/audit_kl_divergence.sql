WITH hours AS (
  SELECT unnest(['start_ts', 'end_ts', 'loaded_at']) AS target_column,
         hour(unnest([epoch_ms(start_ts * 1000), epoch_ms(end_ts * 1000), loaded_at])) AS of_day
  FROM dine_orders
), shares AS (
  SELECT target_column, of_day, count(*) / (SELECT count(*) FROM dine_orders) AS part
  FROM hours GROUP BY target_column, of_day
), terms AS (
  SELECT q.target_column, (p.part - q.part) * ln(p.part / q.part) AS term
  FROM shares p JOIN shares q USING (of_day) WHERE p.target_column = 'start_ts'
)
SELECT target_column, count(term) AS shared_values, coalesce(sum(term), 0) AS divergence,
       divergence > 0.1 AS failed
FROM unnest(['end_ts', 'loaded_at']) t(target_column) LEFT JOIN terms USING (target_column)
GROUP BY target_column
