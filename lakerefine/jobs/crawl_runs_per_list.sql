WITH c AS (SELECT list_id, reference_date AS t, count(*) AS n FROM silver WHERE reference_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, date_diff('second', lag(t) OVER (PARTITION BY list_id ORDER BY t), t) AS gap FROM c),
r AS (SELECT *, count_if(gap IS NULL OR gap > 7200) OVER (PARTITION BY list_id ORDER BY t) AS run FROM g)
SELECT list_id, min(t) AS run_start, max(t) AS run_end, CAST(sum(n) AS BIGINT) AS n_snapshots,
       coalesce(max(gap) FILTER (WHERE gap <= 7200), 0) AS longest_gap_s, max(gap) FILTER (WHERE gap > 7200) AS pause_before_s
FROM r GROUP BY list_id, run
