WITH t AS (SELECT * FROM silver WHERE product_id IS NOT NULL AND reference_date IS NOT NULL),
l AS (SELECT product_id, max(reference_date) AS last_seen, count(*) AS n_snapshots FROM t GROUP BY 1)
SELECT l.product_id, l.last_seen, max(t.price) AS last_price, bool_or(t.is_available) AS last_available, l.n_snapshots
FROM l JOIN t ON t.product_id = l.product_id AND t.reference_date = l.last_seen
GROUP BY l.product_id, l.last_seen, l.n_snapshots
