SELECT l_partkey, count(*) AS line_count, count(DISTINCT l_orderkey) AS order_count,
  sum(l_quantity) AS quantity
FROM lineitem
GROUP BY l_partkey
