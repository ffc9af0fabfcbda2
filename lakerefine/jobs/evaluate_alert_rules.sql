WITH s AS (SELECT sv.*, p.store_id FROM silver sv LEFT JOIN product_source p ON p.product_id = sv.product_id),
r AS (SELECT * FROM alert_rules WHERE is_active),
x AS (
  SELECT r.rule_id, s.*, concat_ws('|', CASE WHEN len(r.group_by) >= 1 THEN coalesce(CASE r.group_by[1] WHEN 'product_id' THEN CAST(s.product_id AS VARCHAR) WHEN 'store_id' THEN CAST(s.store_id AS VARCHAR) WHEN 'list_id' THEN CAST(s.list_id AS VARCHAR) END, '') END,
                                        CASE WHEN len(r.group_by) >= 2 THEN coalesce(CASE r.group_by[2] WHEN 'product_id' THEN CAST(s.product_id AS VARCHAR) WHEN 'store_id' THEN CAST(s.store_id AS VARCHAR) WHEN 'list_id' THEN CAST(s.list_id AS VARCHAR) END, '') END,
                                        CASE WHEN len(r.group_by) >= 3 THEN coalesce(CASE r.group_by[3] WHEN 'product_id' THEN CAST(s.product_id AS VARCHAR) WHEN 'store_id' THEN CAST(s.store_id AS VARCHAR) WHEN 'list_id' THEN CAST(s.list_id AS VARCHAR) END, '') END) AS group_key
  FROM r JOIN s ON s.reference_date >= TIMESTAMP '2022-06-01' - to_days(r.window_days)
                AND s.reference_date < TIMESTAMP '2022-06-01'),
m AS (
  SELECT rule_id, group_key, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
         avg(review_stars) FILTER (WHERE review_stars <> -1.0) AS avg_review_stars,
         count(*) AS n_snapshots, count(DISTINCT product_id) AS n_products,
         count_if(NOT is_available) AS n_unavailable,
         count_if(is_available) / count(*) AS share_available, count_if(has_sellers) / count(*) AS share_sellers,
         count_if(has_delivery_tax) / count(*) AS share_delivery_tax
  FROM x GROUP BY rule_id, group_key),
missing AS (
  SELECT r.rule_id, CAST(st.store_id AS VARCHAR) AS group_key FROM r, stores st
  WHERE r.group_by = ['store_id']
    AND NOT EXISTS (SELECT 1 FROM m WHERE m.rule_id = r.rule_id AND m.group_key = CAST(st.store_id AS VARCHAR))),
a AS (
  SELECT * FROM m
  UNION ALL
  SELECT rule_id, group_key, NULL, NULL, NULL, NULL, 0, 0, 0, NULL, NULL, NULL FROM missing),
v AS (
  SELECT a.rule_id, a.group_key, r.threshold, r.comparator,
         CAST(CASE r.metric WHEN 'min_price' THEN a.min_price WHEN 'max_price' THEN a.max_price
              WHEN 'avg_price' THEN a.avg_price WHEN 'avg_review_stars' THEN a.avg_review_stars
              WHEN 'n_snapshots' THEN a.n_snapshots WHEN 'n_products' THEN a.n_products
              WHEN 'n_unavailable' THEN a.n_unavailable WHEN 'share_available' THEN a.share_available
              WHEN 'share_sellers' THEN a.share_sellers WHEN 'share_delivery_tax' THEN a.share_delivery_tax END AS DOUBLE) AS metric_value
  FROM a JOIN r ON r.rule_id = a.rule_id)
SELECT rule_id, group_key, metric_value, threshold,
       CASE comparator WHEN '<' THEN metric_value < threshold WHEN '<=' THEN metric_value <= threshold
            WHEN '>' THEN metric_value > threshold WHEN '>=' THEN metric_value >= threshold
            WHEN '=' THEN metric_value = threshold WHEN '!=' THEN metric_value <> threshold END AS triggered
FROM v
