WITH bands(band, lower, upper) AS (VALUES ('ate_50', 0.0, 50.0), ('50_100', 50.0, 100.0),
  ('100_200', 100.0, 200.0), ('200_500', 200.0, 500.0), ('500_mais', 500.0, NULL))
SELECT b.band, count(s.price)::BIGINT AS n_snapshots, count(DISTINCT s.product_id)::BIGINT AS n_products, avg(s.price) AS avg_price
FROM bands b LEFT JOIN silver s
  ON s.price IS NOT NULL AND s.price >= b.lower AND (b.upper IS NULL OR s.price < b.upper)
GROUP BY b.band
