WITH t AS (SELECT * FROM silver WHERE product_id IS NOT NULL AND reference_date IS NOT NULL),
l AS (SELECT product_id, max(reference_date) AS last_seen FROM t GROUP BY 1),
now_at AS (
  SELECT product_id, max(price) AS last_price FROM t JOIN l USING (product_id)
  WHERE reference_date = last_seen GROUP BY 1 HAVING bool_or(is_available) AND max(price) > 0),
offers AS (
  SELECT trim(regexp_replace(lower(p.title), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS game, p.store_id, p.product_id, n.last_price
  FROM product_source p JOIN now_at n ON n.product_id = p.product_id WHERE p.title IS NOT NULL),
best AS (SELECT game, store_id, count(*) AS n_products, min(last_price) AS best_price FROM offers GROUP BY 1, 2),
least AS (SELECT game, min(best_price) AS price FROM best GROUP BY 1 HAVING count(*) >= 2)
SELECT b.game, b.store_id, b.n_products, b.best_price,
  (SELECT min(o.product_id) FROM offers o WHERE o.game = b.game AND o.store_id = b.store_id AND o.last_price = b.best_price) AS best_product_id,
  b.best_price / least.price - 1 AS gap_to_cheapest
FROM best b JOIN least ON least.game = b.game
