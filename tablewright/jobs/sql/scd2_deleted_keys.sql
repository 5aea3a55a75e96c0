WITH snapshots AS (
  SELECT event_date, row_number() OVER (ORDER BY event_date) AS n
  FROM (SELECT DISTINCT event_date FROM menu_days)
), runs AS (
  SELECT id, item_name, price, min(event_date) AS first_date, min(n) AS first_n, max(n) AS last_n
  FROM (
    SELECT *, n - row_number() OVER (PARTITION BY id, item_name, price ORDER BY n) AS run
    FROM menu_days JOIN snapshots USING (event_date)
  )
  GROUP BY id, item_name, price, run
), last_runs AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS version_count FROM runs
  QUALIFY last_n = max(last_n) OVER (PARTITION BY id)
)
SELECT id, item_name, price, event_date AS deleted_on, version_count
FROM last_runs JOIN snapshots ON n = last_n + 1
