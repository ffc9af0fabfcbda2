-- Silver snapshots from well-formed staged documents (DuckDB).
SELECT line_no, product_id, title, price, c_added_date AS added_date, c_review_stars AS review_stars,
       sellers_price, delivery_price AS delivery_tax_price, c_reference_date AS reference_date,
       availability IS NULL AS is_available, c_availability_date AS availability_date,
       sellers_price IS NOT NULL AS has_sellers, delivery_price IS NOT NULL AS has_delivery_tax
FROM documents_cleaned WHERE corrupt_record IS NULL
