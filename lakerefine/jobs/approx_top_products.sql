SELECT CAST(row_number() OVER (ORDER BY n DESC, product_id) AS INTEGER) AS rank, product_id, n AS est_snapshots
FROM (SELECT product_id, count(*) AS n FROM silver WHERE product_id IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
