-- A remaining part starts at its addition's start or at the end of a removal.
WITH additions AS (
  SELECT * FROM interval_log WHERE NOT is_removed AND start_ts < end_ts
), cuts AS (
  SELECT a.id, r.start_ts AS low, r.end_ts AS high
  FROM additions a JOIN interval_log r USING (model_name, model_version, is_dev)
  WHERE r.is_removed AND r.start_ts < r.end_ts AND r.start_ts < a.end_ts AND a.start_ts < r.end_ts
), starts AS (
  SELECT * FROM (SELECT id, start_ts AS point FROM additions UNION SELECT id, high FROM cuts) s
  WHERE NOT EXISTS (SELECT 1 FROM cuts c WHERE c.id = s.id AND low <= point AND point < high)
)
SELECT id, model_name, point AS start_ts,
       coalesce((SELECT min(low) FROM cuts c WHERE c.id = s.id AND low > point), a.end_ts) AS end_ts
FROM starts s JOIN additions a USING (id)
WHERE point < a.end_ts
