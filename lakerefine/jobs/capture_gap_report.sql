WITH t AS (SELECT DISTINCT product_id, reference_date FROM silver WHERE product_id IS NOT NULL AND reference_date IS NOT NULL),
g AS (SELECT product_id, lag(reference_date) OVER (PARTITION BY product_id ORDER BY reference_date) AS gap_start,
             reference_date AS gap_end FROM t)
SELECT product_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 72
