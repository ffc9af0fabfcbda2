SELECT product_id, count(*) AS n_snapshots, count(DISTINCT list_id) AS n_lists, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) AS n_distinct_prices
FROM silver WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) >= 5
