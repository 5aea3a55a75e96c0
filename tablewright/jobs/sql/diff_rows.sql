WITH dates AS (
  SELECT event_date AS source_date, lead(event_date) OVER (ORDER BY event_date) AS target_date
  FROM (SELECT DISTINCT event_date FROM menu_days)
  QUALIFY target_date IS NOT NULL
), pairs AS (
  SELECT source_date, target_date, id,
         s.event_date IS NOT NULL AS s_exists, t.event_date IS NOT NULL AS t_exists,
         s.item_name AS s_name, t.item_name AS t_name, s.price AS s_price, t.price AS t_price,
         s.item_name IS NOT DISTINCT FROM t.item_name AS name_matches,
         round(s.price, 3) IS NOT DISTINCT FROM round(t.price, 3) AS price_matches,
         s_exists AND t_exists AND name_matches AND price_matches AS full_match
  FROM (SELECT * FROM dates JOIN menu_days ON event_date = source_date) s
  FULL JOIN (SELECT * FROM dates JOIN menu_days ON event_date = target_date) t
    USING (source_date, target_date, id)
)
SELECT * EXCLUDE (target_date) FROM pairs
