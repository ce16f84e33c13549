-- Raw spellings per trimmed, title-cased country key.
WITH k AS (
  SELECT CASE WHEN trim(country, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(country, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country_key, country AS spelling
  FROM user_records WHERE country IS NOT NULL),
s AS (SELECT country_key, spelling, count(*) AS rows FROM k WHERE country_key <> '' GROUP BY 1, 2)
SELECT country_key, spelling, rows, count(*) OVER (PARTITION BY country_key) AS variants FROM s
