WITH counted AS (
  SELECT product_id, transaction_amount AS amount,
    count(*) OVER (PARTITION BY product_id, transaction_amount) AS uses
  FROM purchases
)
SELECT product_id, count(*) AS purchase_count, quantile_disc(amount, 0.5) AS median_amount,
  first(amount ORDER BY uses DESC, amount) AS usual_amount, entropy(amount) AS entropy_bits
FROM counted
GROUP BY product_id
