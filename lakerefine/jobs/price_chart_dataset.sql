SELECT CAST(s.reference_date AS DATE) AS day, p.store_id, count(*) AS n_snapshots, avg(s.price) AS avg_price,
       min(s.price) AS min_price, CAST(count_if(s.is_available) AS BIGINT) AS n_available,
       count_if(s.is_available) / count(*) AS share_available
FROM silver s LEFT JOIN product_source p ON p.product_id = s.product_id
WHERE s.reference_date IS NOT NULL GROUP BY 1, 2
