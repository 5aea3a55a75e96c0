WITH marked AS (
  SELECT *, event_date BETWEEN '2024-01-01' AND '2024-01-20'
         OR event_date BETWEEN '2024-02-10' AND '2024-02-29' AS was_done
  FROM order_items WHERE event_date BETWEEN '2024-01-01' AND '2024-03-30'
)
SELECT event_date, item_id, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       if(was_done, 'earlier', 'backfill') AS built_by
FROM marked
WHERE NOT was_done OR loaded_at < '2024-03-01'
GROUP BY ALL
