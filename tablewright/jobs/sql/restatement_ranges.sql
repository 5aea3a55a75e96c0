-- Lists every range that some chain of parents demands of a model; the result spans them all.
WITH RECURSIVE units(interval_unit, step) AS (
  VALUES ('five_minute', INTERVAL 5 MINUTE), ('quarter_hour', INTERVAL 15 MINUTE),
         ('half_hour', INTERVAL 30 MINUTE), ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 1 DAY),
         ('month', INTERVAL 1 MONTH), ('year', INTERVAL 1 YEAR)
), links AS (
  SELECT DISTINCT parent, model_name AS child
  FROM (SELECT model_name, unnest(parents) AS parent FROM model_catalog)
  WHERE parent IN (SELECT model_name FROM model_catalog)
), models AS (
  SELECT * FROM model_catalog LEFT JOIN units USING (interval_unit)
  WHERE kind_name NOT IN ('external', 'history')
), feeds AS (
  SELECT parent, child FROM links
  UNION ALL
  SELECT NULL, model_name FROM models WHERE list_contains(meta.tags, 'billing')
), demands AS (
  SELECT NULL::VARCHAR AS model_name, false AS widens, NULL::TIMESTAMP AS low, NULL::TIMESTAMP high
  UNION
  SELECT model_name, widens, coalesce(time_bucket(step, low), low),
         coalesce(time_bucket(step, high - INTERVAL 1 MILLISECOND) + step, high)
  FROM (
    SELECT m.model_name, step, kind_name IN ('time_range', 'unique_key') AS widens,
           least(TIMESTAMP '2024-03-14 10:20', if(d.widens, d.low, NULL),
                 if(kind_name = 'time_range', NULL, epoch_ms(start_ts))) AS low,
           greatest(TIMESTAMP '2024-03-14 11:40', if(d.widens, d.high, NULL),
                    if(depends_on_past, TIMESTAMP '2024-04-01', NULL)) AS high
    FROM demands d
    JOIN feeds ON parent IS NOT DISTINCT FROM d.model_name
    JOIN models m ON m.model_name = child
  )
)
SELECT model_name, epoch_ms(min(low)) AS range_start, epoch_ms(max(high)) AS range_end
FROM demands WHERE model_name IS NOT NULL
GROUP BY model_name
