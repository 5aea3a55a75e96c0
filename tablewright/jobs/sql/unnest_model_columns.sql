WITH specs AS (
  SELECT model_name, meta, parents, generate_subscripts(column_specs, 1) AS spec_no,
         unnest(column_specs) AS spec
  FROM model_catalog
)
SELECT model_name, spec_no::INT AS spec_no, spec.col_name AS col_name, spec.col_type AS col_type,
       nullif(count(spec.col_type) OVER (PARTITION BY model_name, spec.col_type), 0)::INT
         AS same_type_count,
       meta.owner AS owner, len(meta.tags)::INT AS tag_count, parents[1] AS first_parent,
       json_merge_patch('{}', coalesce(to_json(spec), '{}'))::VARCHAR AS spec_json
FROM specs
