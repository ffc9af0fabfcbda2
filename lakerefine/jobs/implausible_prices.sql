WITH r AS (SELECT _id, _airbyte_ab_id, product_id, price FROM wishlist_raw WHERE product_id IS NOT NULL AND price IS NOT NULL),
m AS (SELECT *, median(price) OVER (PARTITION BY product_id) AS median_price FROM r),
d AS (SELECT *, median(abs(price - median_price)) OVER (PARTITION BY product_id) AS median_deviation FROM m)
SELECT * FROM d WHERE abs(price - median_price) > median_price / 2 AND abs(price - median_price) > 5 * median_deviation
