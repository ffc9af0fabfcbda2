WITH t AS (SELECT * FROM silver WHERE product_id IS NOT NULL AND reference_date IS NOT NULL),
l AS (SELECT product_id, max(reference_date) AS last_seen FROM t GROUP BY 1),
lp AS (SELECT l.product_id, max(t.price) AS last_price FROM l JOIN t ON t.product_id = l.product_id AND t.reference_date = l.last_seen GROUP BY 1)
SELECT p.product_id, p.list_price, lp.last_price, 1 - lp.last_price / CAST(p.list_price AS DOUBLE) AS pct_below_list
FROM product_source p JOIN lp ON lp.product_id = p.product_id
WHERE p.list_price > 0 AND lp.last_price IS NOT NULL
