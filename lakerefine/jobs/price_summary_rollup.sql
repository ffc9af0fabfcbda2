SELECT CAST(reference_date AS DATE) AS day, count(*) AS n_snapshots, count(price) AS n_priced,
       sum(price) AS price_sum, min(price) AS price_min, max(price) AS price_max,
       CAST(count_if(is_available) AS BIGINT) AS n_available, CAST(count_if(review_stars <> -1.0) AS BIGINT) AS n_rated,
       coalesce(sum(review_stars) FILTER (WHERE review_stars <> -1.0), 0.0) AS stars_sum,
       avg(price) AS avg_price, avg(review_stars) FILTER (WHERE review_stars <> -1.0) AS avg_stars
FROM silver GROUP BY 1
