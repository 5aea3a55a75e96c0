WITH RECURSIVE links AS (
  SELECT DISTINCT parent, model_name AS child
  FROM (SELECT model_name, unnest(parents) AS parent FROM model_catalog)
  WHERE parent IN (SELECT model_name FROM model_catalog)
), judged AS (
  SELECT model_name, source_changed_ts,
         CASE WHEN last_altered_ts IS NULL THEN 'never_built'
              WHEN source_changed_ts > last_altered_ts THEN 'source_changed' END AS own_reason
  FROM model_catalog
  LEFT JOIN (
    SELECT child, max(last_altered_ts) AS source_changed_ts
    FROM links JOIN model_catalog ON model_name = parent
    WHERE kind_name = 'external' GROUP BY child
  ) ON child = model_name
  WHERE kind_name <> 'external'
), due AS (
  SELECT model_name FROM judged WHERE own_reason IS NOT NULL
  UNION
  SELECT child FROM due JOIN links ON parent = due.model_name JOIN judged j ON j.model_name = child
)
SELECT model_name, source_changed_ts,
       coalesce(own_reason, if(model_name IN (FROM due), 'upstream_due', 'fresh')) AS reason
FROM judged
