WITH pairs AS (
  SELECT 'currency' AS other_column, 43.773 AS critical, payment_method AS a, currency AS b
  FROM purchases
  UNION ALL
  SELECT 'weekday', 50.998, payment_method, dayname(transaction_timestamp) FROM purchases
), cells AS (
  SELECT other_column, critical, a, b, count(*) AS observed,
         sum(count(*)) OVER (PARTITION BY other_column, a)
           * sum(count(*)) OVER (PARTITION BY other_column, b)
           / sum(count(*)) OVER (PARTITION BY other_column) AS expected
  FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
  GROUP BY other_column, critical, a, b
)
SELECT other_column, expect_dependent,
       (count(DISTINCT a) - 1) * (count(DISTINCT b) - 1) AS degrees_of_freedom,
       sum((observed - expected) ** 2 / expected) AS chi_square,
       if(expect_dependent, chi_square <= critical, chi_square > critical) AS failed
FROM cells, unnest([true, false]) t(expect_dependent)
GROUP BY other_column, critical, expect_dependent
