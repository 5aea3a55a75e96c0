SELECT customer_id,
       sum(if(payment_method = 'card', transaction_amount, 0))::DECIMAL(20, 2) card_amount,
       sum(if(payment_method = 'wallet', transaction_amount, 0))::DECIMAL(20, 2) wallet_amount,
       sum(if(payment_method = 'transfer', transaction_amount, 0))::DECIMAL(20, 2) transfer_amount,
       sum(if(payment_method = 'voucher', transaction_amount, 0))::DECIMAL(20, 2) voucher_amount,
       count(*) FILTER (transaction_amount >= 100) AS at_least_100,
       count(*) FILTER (transaction_amount >= 1000) AS at_least_1000
FROM purchases
GROUP BY customer_id
