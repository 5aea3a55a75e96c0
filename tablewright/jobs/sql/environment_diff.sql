WITH s AS (
  FROM dine_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at) = 1
), t AS (
  FROM dine_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1 AND waiter_id IS NOT NULL
), pairs AS (
  SELECT 'orders' AS model_name, s.id IS NOT NULL AS in_s, t.id IS NOT NULL AS in_t,
         ['customer_id', 'waiter_id', 'event_date'] AS names,
         [s.customer_id IS DISTINCT FROM t.customer_id, s.waiter_id IS DISTINCT FROM t.waiter_id,
          s.event_date IS DISTINCT FROM t.event_date] AS differences
  FROM s FULL JOIN t ON s.id = t.id
  UNION ALL
  SELECT 'customer_days', bool_or(is_s), bool_or(NOT is_s), ['order_count'],
         [count_if(is_s) != count_if(NOT is_s)]
  FROM (SELECT *, true AS is_s FROM s UNION ALL SELECT *, false FROM t)
  GROUP BY customer_id, event_date
)
SELECT model_name, column_name, count(*) FILTER (in_s AND in_t AND differs) AS mismatches,
       count(*) FILTER (in_s) AS s_count, count(*) FILTER (in_t) AS t_count,
       count(*) FILTER (in_s AND in_t) AS join_count, count(*) FILTER (NOT in_t) AS s_only_count,
       count(*) FILTER (NOT in_s) AS t_only_count,
       count(*) FILTER (in_s AND in_t AND NOT list_bool_or(differences)) AS full_match_count
FROM (SELECT *, unnest(names) AS column_name, unnest(differences) AS differs FROM pairs)
GROUP BY ALL
