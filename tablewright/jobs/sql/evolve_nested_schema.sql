WITH specs AS (
  SELECT model_name, generate_subscripts(column_specs, 1) AS spec_no, unnest(column_specs) AS spec
  FROM model_catalog
)
SELECT model_name, meta IS NULL AS meta_is_null, meta.owner AS owner, NULL::VARCHAR AS team,
       meta.retention_days AS retention_days, len(column_specs)::INT AS spec_count,
       spec_no::INT AS spec_no, NULL::BOOLEAN AS is_key, spec.col_name AS col_name,
       spec.col_type AS col_type, NULL::VARCHAR AS max_length
FROM model_catalog LEFT JOIN specs USING (model_name)
