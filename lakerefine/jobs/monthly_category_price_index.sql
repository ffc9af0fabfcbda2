WITH m AS (
  SELECT p.category, CAST(date_trunc('month', s.reference_date) AS DATE) AS month, avg(s.price) AS avg_price
  FROM silver s JOIN product_source p ON p.product_id = s.product_id
  WHERE s.price IS NOT NULL AND s.reference_date IS NOT NULL GROUP BY 1, 2)
SELECT m.category, m.month, m.avg_price, 100.0 * m.avg_price / nullif(b.avg_price, 0.0) AS price_index
FROM m LEFT JOIN m b ON b.category IS NOT DISTINCT FROM m.category AND b.month = DATE '2021-06-01'
