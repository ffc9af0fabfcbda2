SELECT availability_date, count(*) AS n_snapshots, count(DISTINCT product_id) AS n_products,
       avg(date_diff('day', CAST(reference_date AS DATE), availability_date)) AS avg_days_ahead
FROM silver WHERE availability_date IS NOT NULL GROUP BY 1
