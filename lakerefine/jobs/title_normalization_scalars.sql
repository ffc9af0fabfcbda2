WITH t AS (SELECT *, lower(trim(regexp_replace(title, '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g'))) AS tc FROM product_source)
SELECT product_id, tc AS title_clean, CAST(length(tc) AS INTEGER) AS n_chars,
       CAST(CASE WHEN tc = '' THEN 0 ELSE len(string_split(tc, ' ')) END AS INTEGER) AS n_words,
       CAST(len(tags) AS INTEGER) AS n_tags,
       CASE WHEN regexp_full_match(players, '\d+-\d+') THEN try_cast(split_part(players, '-', 1) AS INTEGER) END AS min_players,
       CASE WHEN regexp_full_match(players, '\d+-\d+') THEN try_cast(split_part(players, '-', 2) AS INTEGER) END AS max_players,
       CAST(date_diff('day', CAST(updated_at AS DATE), DATE '2022-06-01') AS INTEGER) AS days_since_update,
       CAST(round(list_price, 0) AS BIGINT) AS list_price_rounded
FROM t
