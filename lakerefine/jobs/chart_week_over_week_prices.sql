WITH c AS (
  SELECT CAST(s.reference_date AS DATE) AS day, p.store_id, avg(s.price) AS avg_price
  FROM silver s LEFT JOIN product_source p ON p.product_id = s.product_id
  WHERE s.reference_date IS NOT NULL GROUP BY 1, 2)
SELECT a.day, a.store_id, a.avg_price, b.avg_price AS prev_week_avg_price,
       a.avg_price / nullif(b.avg_price, 0.0) - 1 AS change_ratio
FROM c a LEFT JOIN c b ON b.store_id IS NOT DISTINCT FROM a.store_id AND b.day = a.day - 7
