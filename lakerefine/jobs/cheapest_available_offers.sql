SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY price, product_id, reference_date NULLS LAST, list_id, title NULLS LAST) AS INTEGER) AS position,
         price, product_id, reference_date, list_id, title
  FROM silver WHERE is_available AND price IS NOT NULL AND product_id IS NOT NULL)
WHERE position BETWEEN 51 AND 100
