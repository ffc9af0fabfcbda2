SELECT s.product_id, s.reference_date, s.price, p.brand, p.category, p.store_id, p.list_price,
       1 - s.price / nullif(CAST(p.list_price AS DOUBLE), 0.0) AS discount
FROM silver s LEFT JOIN product_source p ON p.product_id = s.product_id
