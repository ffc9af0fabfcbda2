WITH t AS (SELECT * FROM silver WHERE product_id IS NOT NULL AND reference_date IS NOT NULL),
l AS (SELECT product_id, max(reference_date) AS last_seen FROM t GROUP BY 1),
p AS (
  SELECT t.product_id, l.last_seen,
    max(t.price) FILTER (t.reference_date = l.last_seen) AS last_price,
    bool_or(t.is_available) FILTER (t.reference_date = l.last_seen) AS last_available,
    min(t.price) FILTER (t.reference_date < l.last_seen AND t.price > 0) AS former_low
  FROM t JOIN l ON l.product_id = t.product_id GROUP BY 1, 2)
SELECT w.list_id, w.product_id, wishlists.owner_handle, p.last_seen, p.last_price, p.former_low, 1 - p.last_price / p.former_low AS saving
FROM (SELECT DISTINCT list_id, product_id FROM t) w
JOIN p ON p.product_id = w.product_id
LEFT JOIN wishlists ON wishlists.list_id = w.list_id
WHERE p.last_available AND p.last_price > 0 AND p.last_price < p.former_low
