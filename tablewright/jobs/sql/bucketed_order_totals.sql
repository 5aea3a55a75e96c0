SELECT o_orderkey, o_custkey, count(l_orderkey) AS line_count,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY ALL
