SELECT id, previous_id, if(id = previous_id, 'repeat', 'gap') AS problem
FROM (SELECT id, lag(id) OVER (ORDER BY id) AS previous_id FROM dine_orders)
WHERE id <> previous_id + 1
