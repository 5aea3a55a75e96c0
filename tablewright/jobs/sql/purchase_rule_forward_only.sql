WITH paired AS (
  SELECT *, transaction_timestamp >= '2024-03-01' AS is_new
  FROM purchases LEFT JOIN product_usage USING (product_id, customer_id)
)
SELECT transaction_id, transaction_timestamp::DATE AS transaction_date,
       CASE WHEN usage_count > if(is_new, 50, 100)
             AND feature_utilization_score > if(is_new, 0.5, 0.8) THEN 'Power User'
            WHEN usage_count > 50 THEN 'Regular User'
            WHEN user_segment IS NULL THEN 'New User'
            ELSE 'Light User' END AS user_type,
       if(is_new, usage_count, NULL) AS usage_count
FROM paired
