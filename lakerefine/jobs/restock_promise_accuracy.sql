WITH promises AS (SELECT DISTINCT product_id, availability_date FROM silver
                  WHERE product_id IS NOT NULL AND availability_date <=
                    (SELECT max(CAST(reference_date AS DATE)) FROM silver WHERE product_id IS NOT NULL)),
stock AS (SELECT product_id, max(CAST(reference_date AS DATE)) AS last_in_stock FROM silver
          WHERE product_id IS NOT NULL AND is_available AND reference_date IS NOT NULL GROUP BY 1)
SELECT c.store_id, CAST(date_trunc('month', p.availability_date) AS DATE) AS month, count(*) AS n_promises,
       CAST(count_if(coalesce(s.last_in_stock >= p.availability_date, false)) AS BIGINT) AS n_kept,
       count_if(coalesce(s.last_in_stock >= p.availability_date, false)) / count(*) AS share_kept
FROM promises p LEFT JOIN stock s ON s.product_id = p.product_id
LEFT JOIN product_source c ON c.product_id = p.product_id
GROUP BY 1, 2
