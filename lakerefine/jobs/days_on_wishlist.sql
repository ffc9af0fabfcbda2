SELECT list_id, product_id, min(added_date) AS first_added, max(reference_date) AS last_seen,
       CAST(date_diff('day', min(added_date), CAST(max(reference_date) AS DATE)) AS INTEGER) AS days_listed
FROM silver WHERE product_id IS NOT NULL GROUP BY 1, 2
