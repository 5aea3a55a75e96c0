WITH RECURSIVE links AS (
  SELECT DISTINCT parent, model_name AS child
  FROM (SELECT model_name, unnest(parents) AS parent FROM model_catalog)
  WHERE parent IN (SELECT model_name FROM model_catalog)
), paths(upstream_model, downstream_model, distance)
USING KEY (upstream_model, downstream_model) AS (
  SELECT parent, child, 1 FROM links
  UNION ALL
  SELECT DISTINCT p.upstream_model, child, p.distance + 1
  FROM paths p
  JOIN links ON parent = p.downstream_model
  ANTI JOIN recurring.paths known
    ON known.upstream_model = p.upstream_model AND known.downstream_model = child
)
SELECT * FROM paths WHERE upstream_model <> downstream_model
