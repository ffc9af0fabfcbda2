WITH t AS (SELECT * FROM silver WHERE product_id IS NOT NULL AND reference_date IS NOT NULL AND price IS NOT NULL),
e AS (SELECT product_id, min(reference_date) AS t0, max(reference_date) AS t1 FROM t GROUP BY 1),
p AS (SELECT e.product_id, min(t.price) FILTER (WHERE t.reference_date = e.t0) AS first_price,
             min(t.price) FILTER (WHERE t.reference_date = e.t1) AS last_price
      FROM e JOIN t ON t.product_id = e.product_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY first_price - last_price DESC, product_id) AS INTEGER) AS rank,
       product_id, first_price, last_price, first_price - last_price AS price_drop
FROM p ORDER BY rank LIMIT 20
