WITH entries AS (
  SELECT * FROM interval_log WHERE start_ts < end_ts
), pieces AS (
  SELECT model_name, model_version, is_dev, point AS low,
         lead(point) OVER (PARTITION BY model_name, model_version, is_dev ORDER BY point) AS high
  FROM (SELECT DISTINCT model_name, model_version, is_dev, unnest([start_ts, end_ts]) AS point
        FROM entries)
), kept AS (
  SELECT model_name, model_version, is_dev, low, high
  FROM pieces JOIN entries USING (model_name, model_version, is_dev)
  WHERE start_ts <= low AND high <= end_ts
  GROUP BY ALL
  HAVING NOT arg_max(is_removed, (created_ts, is_removed))
), coverage AS (
  SELECT model_name, model_version, is_dev, min(low) AS start_ts, max(high) AS end_ts
  FROM (
    SELECT *, high - sum(high - low)
             OVER (PARTITION BY model_name, model_version, is_dev ORDER BY low) AS run
    FROM kept
  )
  GROUP BY model_name, model_version, is_dev, run
)
SELECT *, max(end_ts) OVER (PARTITION BY model_name, model_version, is_dev) AS latest_end_ts
FROM coverage
