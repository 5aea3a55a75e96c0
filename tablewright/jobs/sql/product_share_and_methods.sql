SELECT product_id, count(*) AS purchase_count, sum(transaction_amount)::DECIMAL(20, 2) AS amount,
       avg(transaction_amount) AS mean_amount, stddev_samp(transaction_amount) AS stddev_amount,
       amount / (SELECT nullif(sum(transaction_amount), 0) FROM purchases) AS amount_share,
       list_sort(list_distinct(list(payment_method))) AS methods
FROM purchases
GROUP BY product_id
HAVING count(*) > 1
