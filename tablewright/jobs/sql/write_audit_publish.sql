WITH batches AS (
  SELECT DATE '2024-01-01' + n::INT AS batch_start,
         least(batch_start + 9, DATE '2024-03-31') AS batch_end
  FROM range(0, 91, 10) t(n)
)
SELECT batch_start, count(id) AS staged_rows,
       count(id) FILTER (order_id IS NULL OR item_id IS NULL OR quantity IS NULL) AS null_rows,
       count(id) FILTER (quantity <= 0) AS nonpositive_rows,
       count(id) - count(DISTINCT id) AS repeated_rows,
       null_rows + nonpositive_rows = 0 AS published,
       if(published, staged_rows, count(id) FILTER (loaded_at < '2024-02-15')) AS live_rows
FROM batches LEFT JOIN order_items ON event_date BETWEEN batch_start AND batch_end
GROUP BY batch_start
