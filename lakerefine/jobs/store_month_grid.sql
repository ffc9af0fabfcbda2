WITH months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2021-06-01', DATE '2022-06-01', INTERVAL 1 MONTH) t(m)),
counts AS (
  SELECT p.store_id, CAST(date_trunc('month', s.reference_date) AS DATE) AS month, count(*) AS n, count(DISTINCT s.product_id) AS np
  FROM silver s JOIN product_source p ON p.product_id = s.product_id
  WHERE s.reference_date IS NOT NULL GROUP BY 1, 2)
SELECT st.store_id, m.month, coalesce(c.n, 0)::BIGINT AS n_snapshots, coalesce(c.np, 0)::BIGINT AS n_products
FROM stores st, months m LEFT JOIN counts c ON c.store_id = st.store_id AND c.month = m.month
