SELECT (grouping(p.store_id) + grouping(p.category) + grouping(lower(trim(p.brand))))::INTEGER AS level,
       p.store_id, p.category, lower(trim(p.brand)) AS brand, count(*) AS n_snapshots, avg(s.price) AS avg_price
FROM silver s JOIN product_source p ON p.product_id = s.product_id
GROUP BY ROLLUP (p.store_id, p.category, lower(trim(p.brand)))
