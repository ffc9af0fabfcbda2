SELECT * FROM product_source
