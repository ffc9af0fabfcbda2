SELECT p.store_id, count(*) AS n_snapshots, CAST(count_if(s.has_delivery_tax) AS BIGINT) AS n_with_fee_shown,
       CAST(count_if(s.delivery_tax_price = 0) AS BIGINT) AS n_free,
       avg(s.delivery_tax_price) FILTER (WHERE s.delivery_tax_price > 0) AS avg_fee,
       count_if(s.has_delivery_tax) / count(*) AS share_fee_shown
FROM silver s LEFT JOIN product_source p ON p.product_id = s.product_id
GROUP BY p.store_id
