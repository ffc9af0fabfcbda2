WITH o AS (SELECT owner_handle, count(*) AS n_lists, CAST(count_if(is_public) AS BIGINT) AS n_public FROM wishlists GROUP BY 1),
a AS (SELECT w.owner_handle, count(*) AS n_snapshots, count(DISTINCT s.product_id) AS n_products, max(s.reference_date) AS last_seen
      FROM silver s JOIN wishlists w ON w.list_id = s.list_id GROUP BY 1)
SELECT o.owner_handle, o.n_lists, o.n_public, coalesce(a.n_snapshots, 0)::BIGINT AS n_snapshots,
       coalesce(a.n_products, 0)::BIGINT AS n_products, a.last_seen
FROM o LEFT JOIN a ON a.owner_handle = o.owner_handle
