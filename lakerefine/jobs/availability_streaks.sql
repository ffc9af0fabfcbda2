WITH st AS (SELECT product_id, reference_date, bool_or(is_available) AS av FROM silver
            WHERE product_id IS NOT NULL AND reference_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN lag(av) OVER (PARTITION BY product_id ORDER BY reference_date) IS DISTINCT FROM av THEN 1 ELSE 0 END AS starts FROM st),
r AS (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY reference_date ROWS UNBOUNDED PRECEDING) AS run_id FROM c),
runs AS (SELECT product_id, run_id, count(*) AS len FROM r WHERE NOT av GROUP BY 1, 2),
lastst AS (SELECT product_id, arg_max(av, reference_date) AS last_av FROM st GROUP BY 1)
SELECT runs.product_id, count(*) AS n_unavailable_runs, max(len) AS longest_unavailable_run, NOT any_value(lastst.last_av) AS currently_unavailable
FROM runs JOIN lastst ON lastst.product_id = runs.product_id GROUP BY runs.product_id
