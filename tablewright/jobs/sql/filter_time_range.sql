WITH endings(end_kind, last_instant) AS (
  VALUES ('date', TIMESTAMP '2024-02-29 23:59:59.999999'),
         ('midnight', TIMESTAMP '2024-02-28 23:59:59.999999'),
         ('noon', TIMESTAMP '2024-02-29 11:59:59.999999')
)
SELECT 'dine_orders.event_date' AS source_column, end_kind,
       (SELECT count(*) FROM dine_orders
        WHERE event_date BETWEEN '2024-02-01' AND last_instant::DATE) AS row_count
FROM endings
UNION ALL
SELECT 'dine_orders.start_ts', end_kind,
       (SELECT count(*) FROM dine_orders
        WHERE epoch_ms(start_ts * 1000) BETWEEN '2024-02-01' AND last_instant)
FROM endings
UNION ALL
SELECT 'interval_log.created_ts', end_kind,
       (SELECT count(*) FROM interval_log
        WHERE epoch_ms(created_ts) BETWEEN '2024-02-01' AND last_instant)
FROM endings
UNION ALL
SELECT 'purchases.transaction_timestamp', end_kind,
       (SELECT count(*) FROM purchases
        WHERE transaction_timestamp BETWEEN '2024-02-01' AND last_instant)
FROM endings
UNION ALL
SELECT 'order_item_details.order_ds', end_kind,
       (SELECT count(*) FROM order_item_details
        WHERE order_ds BETWEEN '2024-02-01' AND strftime(last_instant, '%Y-%m-%d'))
FROM endings
