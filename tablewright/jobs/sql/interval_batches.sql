WITH units(interval_unit, step) AS (
  VALUES ('five_minute', INTERVAL 5 MINUTE), ('quarter_hour', INTERVAL 15 MINUTE),
         ('half_hour', INTERVAL 30 MINUTE), ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 1 DAY),
         ('month', INTERVAL 1 MONTH), ('year', INTERVAL 1 YEAR)
), entries AS (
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
), calendar AS (
  SELECT model_name, model_version, lookback, batch_size,
         epoch_ms(slot) AS slot_start, epoch_ms(slot + step) AS slot_end
  FROM (
    SELECT *, unnest(range(time_bucket(step, epoch_ms(start_ts)), TIMESTAMP '2024-04-01', step)) slot
    FROM model_catalog JOIN units USING (interval_unit)
    WHERE kind_name <> 'external'
  )
  WHERE slot + step <= '2024-04-01'
), slots AS (
  SELECT s.*, c.model_name IS NULL AS is_missing
  FROM calendar s
  LEFT JOIN (SELECT * FROM coverage WHERE NOT is_dev) c
    ON c.model_name = s.model_name AND c.model_version = s.model_version
   AND c.start_ts <= slot_start AND slot_end <= c.end_ts
), runs AS (
  SELECT *, count(*) FILTER (NOT is_missing) OVER (PARTITION BY model_name ORDER BY slot_start) run
  FROM slots QUALIFY is_missing
), placed AS (
  SELECT *, (row_number() OVER (PARTITION BY model_name, run ORDER BY slot_start) - 1)
              // if(batch_size >= 1, batch_size, NULL) AS batch
  FROM runs
)
SELECT model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY min(slot_start)))::INT AS batch_no,
       min(slot_start) AS batch_start, max(slot_end) AS batch_end, count(*) AS slot_count
FROM placed
GROUP BY model_name, run, batch
