SELECT _id, _airbyte_ab_id, _airbyte_emitted_at, list_id, product_id, title, price, createdAt, added_date,
       availability, review_stars, sellers_price, delivery_price
FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY _airbyte_emitted_at DESC, _airbyte_ab_id DESC) AS rn FROM wishlist_raw)
WHERE rn = 1
