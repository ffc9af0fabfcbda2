WITH s AS (SELECT product_id, count(*) AS n FROM silver WHERE product_id IS NOT NULL GROUP BY 1)
SELECT coalesce(p.product_id, s.product_id) AS product_id, p.product_id IS NOT NULL AS in_catalog,
       coalesce(s.n, 0)::BIGINT AS n_snapshots, p.is_active
FROM product_source p FULL OUTER JOIN s ON s.product_id = p.product_id
