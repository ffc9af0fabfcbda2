WITH g AS (
  SELECT trim(regexp_replace(lower(title), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS game, count(*) AS n, list(DISTINCT store_id) AS stores
  FROM product_source GROUP BY 1),
w AS (SELECT *, string_split(game, ' ') AS words FROM g WHERE game <> ''),
p AS (
  SELECT game, n, stores, CASE WHEN len(words) = 1 THEN words
    ELSE list_distinct(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) END AS pieces FROM w),
s AS (
  SELECT a.game AS title_a, b.game AS title_b, len(list_intersect(a.pieces, b.pieces)) AS shared,
         len(a.pieces) + len(b.pieces) AS both_sizes, a.n AS n_products_a, b.n AS n_products_b, list_distinct(a.stores || b.stores) AS stores
  FROM p a JOIN p b ON a.game < b.game)
SELECT title_a, title_b, shared / (both_sizes - shared) AS similarity, n_products_a, n_products_b
FROM s WHERE len(stores) > 1 AND shared / (both_sizes - shared) >= 0.6
