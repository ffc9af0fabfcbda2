SELECT p.store_id, CAST(date_trunc('month', s.reference_date) AS DATE) AS month, count(*) AS n_offers,
  count(*) FILTER (s.sellers_price < s.price) AS n_undercut,
  count(*) FILTER (s.sellers_price < s.price) / count(*) AS share_undercut,
  avg(s.price - s.sellers_price) FILTER (s.sellers_price < s.price) AS avg_saving,
  avg(1 - s.sellers_price / s.price) FILTER (s.sellers_price < s.price) AS avg_saving_share,
  max(1 - s.sellers_price / s.price) FILTER (s.sellers_price < s.price) AS max_saving_share
FROM silver s LEFT JOIN product_source p ON p.product_id = s.product_id
WHERE s.reference_date IS NOT NULL AND s.sellers_price IS NOT NULL AND s.price > 0
GROUP BY 1, 2
