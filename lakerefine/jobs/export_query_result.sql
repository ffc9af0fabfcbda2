SELECT product_id, sku, title, brand, category, players, list_price FROM product_source
