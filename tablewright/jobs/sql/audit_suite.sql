WITH february AS (
  SELECT * FROM order_items WHERE event_date BETWEEN '2024-02-01' AND '2024-02-29'
), counts(audit_name, blocking, violations) AS (
  SELECT 'id_not_null', true, count(*) FROM february WHERE id IS NULL
  UNION ALL SELECT 'keys_not_null', true, count(*) FROM february
    WHERE order_id IS NULL OR item_id IS NULL OR quantity IS NULL
  UNION ALL SELECT 'number_of_rows', true, (count(*) <= 10)::BIGINT FROM february
  UNION ALL SELECT 'unique_id', false, count(*) - count(DISTINCT id) FROM february
  UNION ALL SELECT 'quantity_default', true, count(*) FROM february WHERE quantity <= 0
  UNION ALL SELECT 'quantity_strict', false, count(*) FROM february WHERE quantity <= 1
  UNION ALL SELECT 'item_range', false, NULL
)
SELECT *, CASE WHEN violations = 0 THEN 'passed'
               WHEN violations > 0 THEN if(blocking, 'failed', 'warned')
               ELSE 'skipped' END AS outcome
FROM counts
