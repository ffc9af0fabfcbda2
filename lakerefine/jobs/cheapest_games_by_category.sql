WITH t AS (SELECT * FROM silver WHERE product_id IS NOT NULL AND reference_date IS NOT NULL),
l AS (SELECT product_id, max(reference_date) AS last_seen FROM t GROUP BY 1),
now_at AS (
  SELECT product_id, max(price) AS last_price FROM t JOIN l USING (product_id)
  WHERE reference_date = last_seen GROUP BY 1 HAVING bool_or(is_available) AND max(price) > 0)
SELECT p.category, CAST(row_number() OVER (PARTITION BY p.category ORDER BY n.last_price, p.product_id) AS INTEGER) AS rank,
       p.product_id, p.title, n.last_price
FROM product_source p JOIN now_at n ON n.product_id = p.product_id QUALIFY rank <= 10
