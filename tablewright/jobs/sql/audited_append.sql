WITH offered AS (
  SELECT transaction_id, date_trunc('month', loaded_at)::DATE AS batch_month,
         arg_min(transaction_amount, loaded_at) AS amount,
         batch_month = min(batch_month) OVER (PARTITION BY transaction_id) AS is_new
  FROM purchases GROUP BY transaction_id, batch_month
), batches AS (
  SELECT batch_month, count(*) AS offered, count(*) FILTER (is_new) AS added,
         sum(if(is_new, amount, 0)) AS added_amount,
         (sum(added) OVER (ORDER BY batch_month))::BIGINT AS live_rows,
         sum(added_amount) OVER (ORDER BY batch_month) AS live_amount
  FROM offered GROUP BY batch_month
)
SELECT batch_month, if(added = offered, 1, 2) AS attempt, added AS offered_rows,
       0::BIGINT AS violations, true AS published, live_rows,
       live_amount::DECIMAL(20, 2) AS live_amount
FROM batches
UNION ALL
SELECT batch_month, 1, offered, offered - added, false, live_rows - added,
       (live_amount - added_amount)::DECIMAL(20, 2)
FROM batches WHERE added < offered
