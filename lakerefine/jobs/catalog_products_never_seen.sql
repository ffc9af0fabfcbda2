SELECT p.product_id, p.sku, p.title, p.store_id FROM product_source p
WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.product_id = p.product_id)
