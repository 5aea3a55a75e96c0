WITH shown(stage, environment, model_version) AS (
  VALUES ('planned', 'prod', 1), ('planned', 'dev', 2), ('promoted', 'prod', 2),
         ('promoted', 'dev', 2), ('rolled_back', 'prod', 1), ('rolled_back', 'dev', 2)
), figures AS (
  SELECT 1 AS model_version, count(DISTINCT (item_id, event_date)) AS row_count,
         sum(quantity)::BIGINT AS total_quantity
  FROM order_items
  UNION ALL
  SELECT 2, count(DISTINCT (item_id, event_date)), sum(quantity)::BIGINT
  FROM (SELECT DISTINCT ON (id) * FROM order_items WHERE quantity > 0)
)
SELECT * FROM shown JOIN figures USING (model_version)
