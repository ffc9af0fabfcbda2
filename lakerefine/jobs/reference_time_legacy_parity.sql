WITH r AS (SELECT createdAt, substring(createdAt, 1, 19) AS s,
                  regexp_full_match(substring(createdAt, 1, 19), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AS ok FROM wishlist_raw)
SELECT createdAt,
       CASE WHEN ok THEN try_cast(s AS TIMESTAMP) END AS reference_date,
       CASE WHEN ok AND substring(s, 12, 2) BETWEEN '01' AND '11' THEN try_cast(s AS TIMESTAMP)
            WHEN ok AND substring(s, 12, 2) = '12' THEN try_cast(substring(s, 1, 11) || '00' || substring(s, 14) AS TIMESTAMP) END AS reference_date_legacy,
       (CASE WHEN ok THEN try_cast(s AS TIMESTAMP) END) IS DISTINCT FROM
       (CASE WHEN ok AND substring(s, 12, 2) BETWEEN '01' AND '11' THEN try_cast(s AS TIMESTAMP)
             WHEN ok AND substring(s, 12, 2) = '12' THEN try_cast(substring(s, 1, 11) || '00' || substring(s, 14) AS TIMESTAMP) END) AS differs
FROM r
