SELECT _id, count(*) AS n_rows, count(DISTINCT _airbyte_ab_id) AS n_landings, min(_airbyte_emitted_at) AS first_emitted,
       max(_airbyte_emitted_at) AS last_emitted,
       count(DISTINCT (list_id, product_id, title, url, price, createdAt, added_date, availability, review_stars,
                       review_count, seller_name, sellers_price, delivery_price)) = 1 AS same_content
FROM wishlist_raw GROUP BY _id HAVING count(*) > 1
