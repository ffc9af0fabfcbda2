-- Bronze wish-list rows (DuckDB) with the cleaned values next to the raw text.
SELECT *,
  CASE WHEN ad_y || '-' || ad_m || '-' || ad_d ~ '^\d{4}-\d{2}-\d{2}$'
       THEN try_cast(ad_y || '-' || ad_m || '-' || ad_d AS DATE) END AS c_added_date,
  CASE WHEN regexp_extract(review_stars, '^(.{3})', 1) ~ '^ *([0-9]+\.?[0-9]*|\.[0-9]+) *$'
       THEN coalesce(try_cast(regexp_extract(review_stars, '^(.{3})', 1) AS DOUBLE), -1.0) ELSE -1.0 END AS c_review_stars,
  CASE WHEN substring(createdAt, 1, 19) ~ '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'
       THEN try_cast(substring(createdAt, 1, 19) AS TIMESTAMP) END AS c_reference_date,
  CASE WHEN av_y || '-' || av_m || '-' || av_d ~ '^\d{4}-\d{2}-\d{2}$'
       THEN try_cast(av_y || '-' || av_m || '-' || av_d AS DATE) END AS c_availability_date
FROM (
  SELECT *,
    regexp_extract(added_date, '(\d{2}) de (.*?) de (.*)', 1) AS ad_d,
    CASE regexp_extract(added_date, '(\d{2}) de (.*?) de (.*)', 2)
      WHEN 'janeiro' THEN '01' WHEN 'fevereiro' THEN '02' WHEN 'março' THEN '03'
      WHEN 'abril' THEN '04' WHEN 'maio' THEN '05' WHEN 'junho' THEN '06'
      WHEN 'julho' THEN '07' WHEN 'agosto' THEN '08' WHEN 'setembro' THEN '09'
      WHEN 'outubro' THEN '10' WHEN 'novembro' THEN '11' WHEN 'dezembro' THEN '12'
      ELSE regexp_extract(added_date, '(\d{2}) de (.*?) de (.*)', 2) END AS ad_m,
    regexp_extract(added_date, '(\d{2}) de (.*?) de (.*)', 3) AS ad_y,
    string_split(regexp_extract(availability, ' em (.*)\.', 1), '/')[1] AS av_d,
    CASE lower(string_split(regexp_extract(availability, ' em (.*)\.', 1), '/')[2])
      WHEN 'janeiro' THEN '01' WHEN 'fevereiro' THEN '02' WHEN 'março' THEN '03'
      WHEN 'abril' THEN '04' WHEN 'maio' THEN '05' WHEN 'junho' THEN '06'
      WHEN 'julho' THEN '07' WHEN 'agosto' THEN '08' WHEN 'setembro' THEN '09'
      WHEN 'outubro' THEN '10' WHEN 'novembro' THEN '11' WHEN 'dezembro' THEN '12'
      ELSE lower(string_split(regexp_extract(availability, ' em (.*)\.', 1), '/')[2]) END AS av_m,
    string_split(regexp_extract(availability, ' em (.*)\.', 1), '/')[3] AS av_y
  FROM {source}
)
