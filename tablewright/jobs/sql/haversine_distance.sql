SELECT id, lat, lon,
       CASE WHEN isfinite(lat) AND isfinite(lon) THEN 7922 * asin(sqrt(least(1, greatest(0,
         sin(radians(lat - 40) / 2) ** 2
         + cos(radians(lat)) * cos(radians(40)) * sin(radians(lon + 100) / 2) ** 2)))) END AS miles,
       miles * 1.60934 AS kilometres
FROM customer_details
