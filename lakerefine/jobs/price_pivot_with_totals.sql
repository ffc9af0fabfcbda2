SELECT grouping(c.store_id) = 1 AS all_stores, grouping(c.category) = 1 AS all_categories,
       grouping(s.month) = 1 AS all_months, c.store_id, c.category, s.month,
       count(*) AS n_snapshots, count(DISTINCT s.product_id) AS n_products, avg(s.price) AS avg_price,
       count_if(s.is_available) / count(*) AS share_available
FROM (SELECT *, CAST(date_trunc('month', reference_date) AS DATE) AS month FROM silver) s
LEFT JOIN product_source c ON c.product_id = s.product_id
GROUP BY CUBE (c.store_id, c.category, s.month)
