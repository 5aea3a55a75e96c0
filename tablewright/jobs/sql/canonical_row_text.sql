SELECT transaction_id,
       concat(transaction_id, ',', transaction_amount::DECIMAL(18, 3), ',',
              strftime(transaction_timestamp, '%Y-%m-%d %H:%M:%S.%f'), ',', loaded_at::DATE, ',',
              (currency = 'USD')::INT, ',', payment_method, ',', currency) AS row_text
FROM purchases
