WITH d AS (SELECT product_id, CAST(reference_date AS DATE) AS day, count(*) AS n, sum(price) AS ps FROM silver
           WHERE product_id IS NOT NULL AND reference_date IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)
SELECT a.product_id, a.day, sum(b.n)::BIGINT AS n_7d, sum(b.ps) / sum(b.n) AS avg_price_7d
FROM d a JOIN d b ON b.product_id = a.product_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.product_id, a.day
