WITH st AS (SELECT product_id, reference_date, min(price) AS price FROM silver
            WHERE product_id IS NOT NULL AND reference_date IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY reference_date) AS prev_price FROM st)
SELECT product_id, reference_date, prev_price, price, price / nullif(prev_price, 0.0) - 1 AS change_ratio
FROM w WHERE prev_price IS NOT NULL AND price <> prev_price
