WITH seen AS (
  SELECT *, TIMESTAMP '2023-12-02' AS usage_from, TIMESTAMP '2024-03-01' AS usage_until
  FROM purchases
  WHERE transaction_timestamp::DATE BETWEEN '2024-01-01' AND '2024-02-27'
    AND loaded_at < '2024-03-01'
  UNION ALL
  SELECT *, TIMESTAMP '2024-01-29', TIMESTAMP '2024-04-01'
  FROM purchases
  WHERE transaction_timestamp::DATE BETWEEN '2024-02-28' AND '2024-03-31'
)
SELECT transaction_id, p.product_id, p.customer_id, transaction_amount,
       transaction_timestamp::DATE AS transaction_date,
       -- Los Angeles went from eight hours behind UTC to seven at 10:00 UTC on March 10.
       transaction_timestamp - to_hours(if(transaction_timestamp < '2024-03-10 10:00', 8, 7))
         AS transaction_timestamp_pst,
       payment_method, currency, last_usage_date, usage_count, feature_utilization_score,
       user_segment,
       CASE WHEN usage_count > 100 AND feature_utilization_score > 0.8 THEN 'Power User'
            WHEN usage_count > 50 THEN 'Regular User'
            WHEN u.product_id IS NULL THEN 'New User'
            ELSE 'Light User' END AS user_type,
       trunc((epoch_us(transaction_timestamp) - epoch_us(last_usage_date)) / 86400e6)::INT
         AS days_since_last_usage
FROM seen p
LEFT JOIN product_usage u
  ON u.product_id = p.product_id AND u.customer_id = p.customer_id
 AND last_usage_date >= usage_from AND last_usage_date < usage_until
