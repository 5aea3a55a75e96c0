SELECT customer_no::VARCHAR AS customer_no, id,
       CASE WHEN regexp_full_match(register_ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(register_ds AS DATE) END AS register_ds,
       zip, NULL::INT AS loyalty_tier, lat
FROM customer_details
