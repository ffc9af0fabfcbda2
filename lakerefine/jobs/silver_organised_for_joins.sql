WITH w AS (
  SELECT product_id, CAST(reference_date AS DATE) AS day, count(*) AS n, min(price) AS price FROM silver
  WHERE product_id IS NOT NULL AND reference_date IS NOT NULL AND price > 0 GROUP BY 1, 2),
d AS (
  SELECT product_id, CAST(reference_date AS DATE) AS day, count(*) AS n, min(price) AS price FROM documents_silver
  WHERE product_id IS NOT NULL AND reference_date IS NOT NULL AND price > 0 GROUP BY 1, 2)
SELECT product_id, day, coalesce(w.n, 0) AS n_wishlist, coalesce(d.n, 0) AS n_documents,
       w.price AS wishlist_price, d.price AS documents_price, d.price / w.price - 1 AS gap
FROM w FULL JOIN d USING (product_id, day)
