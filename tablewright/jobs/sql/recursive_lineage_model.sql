WITH RECURSIVE links AS MATERIALIZED (
  SELECT model_name AS name, kind_name, [own FOR own IN parents IF own IN known][1] AS parent
  FROM model_catalog, (SELECT list(model_name) AS known FROM model_catalog)
), chains(names) AS (
  SELECT [name] FROM links
  UNION ALL
  SELECT list_append(names, parent) FROM chains JOIN links ON name = names[-1] WHERE parent NOT IN names
)
SELECT names[1] AS model_name, name AS root_model, kind_name AS root_kind, (len(names) - 1)::INT AS depth,
       array_to_string(names, ' < ') AS path, parent IS NOT NULL AS ends_in_cycle
FROM chains JOIN links ON name = names[-1]
QUALIFY depth = max(depth) OVER (PARTITION BY names[1])
