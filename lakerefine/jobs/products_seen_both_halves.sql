SELECT product_id FROM silver WHERE product_id IS NOT NULL AND reference_date < TIMESTAMP '2021-12-01'
INTERSECT
SELECT product_id FROM silver WHERE product_id IS NOT NULL AND reference_date >= TIMESTAMP '2021-12-01'
