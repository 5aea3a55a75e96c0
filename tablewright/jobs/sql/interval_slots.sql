WITH units(interval_unit, step) AS (
  VALUES ('five_minute', INTERVAL 5 MINUTE), ('quarter_hour', INTERVAL 15 MINUTE),
         ('half_hour', INTERVAL 30 MINUTE), ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 1 DAY),
         ('month', INTERVAL 1 MONTH), ('year', INTERVAL 1 YEAR)
), touched AS (
  SELECT id, l.start_ts, l.end_ts, step,
         CASE WHEN is_removed THEN 'outward' WHEN is_dev THEN 'partial' ELSE 'inward' END alignment,
         unnest(range(time_bucket(step, epoch_ms(l.start_ts)), epoch_ms(l.end_ts), step)) AS slot
  FROM interval_log l JOIN model_catalog USING (model_name) JOIN units USING (interval_unit)
  WHERE l.start_ts < l.end_ts
)
SELECT id, alignment, epoch_ms(slot) AS slot_start,
       least(epoch_ms(slot + step), if(alignment = 'partial', end_ts, NULL)) AS slot_end
FROM touched
WHERE alignment <> 'inward' OR slot_start >= start_ts AND slot_end <= end_ts
