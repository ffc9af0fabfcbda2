SELECT product_id, count(*) AS n_offers, avg(sellers_price / price - 1) AS avg_premium, max(sellers_price / price - 1) AS max_premium
FROM silver WHERE product_id IS NOT NULL AND price > 0 AND sellers_price IS NOT NULL GROUP BY 1
