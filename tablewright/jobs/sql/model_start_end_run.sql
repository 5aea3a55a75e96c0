WITH runs(run_no, first_day, run_at) AS (
  VALUES (1, DATE '2024-01-15', TIMESTAMP '2024-02-15 15:00'),
         (2, DATE '2024-02-15', TIMESTAMP '2024-03-10 15:00'),
         (3, DATE '2024-03-10', TIMESTAMP '2024-03-31 15:00')
), counted AS (
  SELECT if(event_date < DATE '2024-03-01', 'retired', 'launched') AS model_name, event_date,
         item_id, if(model_name = 'retired', count(*), count(DISTINCT id)) AS line_count, run_no
  FROM order_items
  JOIN runs ON event_date >= first_day AND event_date < run_at::DATE AND loaded_at < run_at
  GROUP BY event_date, item_id, run_no
)
FROM counted
UNION ALL
SELECT * REPLACE ('combined' AS model_name) FROM counted
