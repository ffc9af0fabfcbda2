SELECT product_id, CAST(reference_date AS DATE) AS day, count(*) AS n_snapshots, min(price) AS min_price,
       max(price) AS max_price, CAST(count_if(is_available) AS BIGINT) AS n_available
FROM silver WHERE product_id IS NOT NULL AND reference_date IS NOT NULL GROUP BY 1, 2
