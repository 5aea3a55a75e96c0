WITH additions AS (
  SELECT *, coalesce(start_ts > max(end_ts) OVER (
           PARTITION BY model_name, model_version, is_dev ORDER BY start_ts, id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
  FROM interval_log WHERE NOT is_removed AND start_ts < end_ts
), islands AS (
  SELECT *, sum(begins::INT) OVER (
           PARTITION BY model_name, model_version, is_dev ORDER BY start_ts, id) AS island
  FROM additions
)
SELECT model_name, model_version, is_dev, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
       count(*) AS entry_count
FROM islands
GROUP BY model_name, model_version, is_dev, island
