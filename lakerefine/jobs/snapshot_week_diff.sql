SELECT DISTINCT product_id FROM silver
WHERE product_id IS NOT NULL AND is_available AND reference_date >= TIMESTAMP '2022-01-03' AND reference_date < TIMESTAMP '2022-01-10'
EXCEPT
SELECT DISTINCT product_id FROM silver
WHERE product_id IS NOT NULL AND is_available AND reference_date >= TIMESTAMP '2022-01-10' AND reference_date < TIMESTAMP '2022-01-17'
