WITH u AS (SELECT product_id, count(*) AS n FROM silver WHERE NOT is_available GROUP BY 1),
tot AS (SELECT count(*) AS t FROM silver WHERE NOT is_available)
SELECT p.product_id, p.sku, u.n AS n_unavailable, u.n / tot.t AS share_of_unavailable
FROM product_source p JOIN u ON u.product_id = p.product_id, tot
