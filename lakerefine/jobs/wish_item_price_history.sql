WITH st AS (SELECT list_id, product_id, reference_date, min(price) AS price, bool_or(is_available) AS is_available FROM silver
            WHERE product_id IS NOT NULL AND reference_date IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT *, lag(reference_date) OVER w AS prev_t,
             (lag(price) OVER w IS NOT DISTINCT FROM price) AND (lag(is_available) OVER w IS NOT DISTINCT FROM is_available) AS same
      FROM st WINDOW w AS (PARTITION BY list_id, product_id ORDER BY reference_date)),
v AS (SELECT * FROM c WHERE prev_t IS NULL OR NOT same)
SELECT list_id, product_id, reference_date AS valid_from,
       lead(reference_date) OVER (PARTITION BY list_id, product_id ORDER BY reference_date) AS valid_to,
       price, is_available,
       lead(reference_date) OVER (PARTITION BY list_id, product_id ORDER BY reference_date) IS NULL AS is_current
FROM v
