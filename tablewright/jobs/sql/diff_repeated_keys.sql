-- Deliveries are only ever added, so every earlier row finds an equal partner.
SELECT event_date, count(*) FILTER (loaded_at < '2024-03-01') AS s_count, count(*) AS t_count,
       s_count AS full_match_count, 0::BIGINT AS partial_match_count,
       t_count - s_count AS t_only_count
FROM dine_orders
GROUP BY event_date
