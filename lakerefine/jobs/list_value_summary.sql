WITH t AS (SELECT * FROM silver WHERE product_id IS NOT NULL AND reference_date IS NOT NULL),
l AS (SELECT list_id, product_id, max(reference_date) AS last_seen FROM t GROUP BY 1, 2),
lp AS (SELECT l.list_id, l.product_id, max(t.price) AS last_price, NOT bool_or(t.is_available) AS out_now
       FROM l JOIN t ON t.list_id = l.list_id AND t.product_id = l.product_id AND t.reference_date = l.last_seen GROUP BY 1, 2),
agg AS (SELECT list_id, count(*) AS n_products, coalesce(sum(last_price), 0.0) AS current_value, CAST(count_if(out_now) AS BIGINT) AS n_out_of_stock FROM lp GROUP BY 1)
SELECT w.list_id, w.owner_handle, w.list_name, coalesce(agg.n_products, 0)::BIGINT AS n_products,
       coalesce(agg.current_value, 0.0) AS current_value, coalesce(agg.n_out_of_stock, 0)::BIGINT AS n_out_of_stock
FROM wishlists w LEFT JOIN agg ON agg.list_id = w.list_id
