SELECT h.hour::INTEGER AS hour, coalesce(c.n_snapshots, 0)::BIGINT AS n_snapshots, coalesce(c.n_products, 0)::BIGINT AS n_products
FROM range(24) AS h(hour)
LEFT JOIN (
  SELECT hour(reference_date) AS hour, count(*) AS n_snapshots, count(DISTINCT product_id) AS n_products
  FROM silver WHERE reference_date IS NOT NULL GROUP BY 1
) c ON c.hour = h.hour
