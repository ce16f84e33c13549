-- Most frequent non-empty domain per country, ties by smallest label.
WITH p AS (
  SELECT CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country, regexp_extract(email, '@([^.]+)\.', 1) AS email_domain, count(*) AS rows
  FROM user_records GROUP BY 1, 2),
f AS (SELECT * FROM p WHERE country IS NOT NULL AND email_domain IS NOT NULL AND email_domain <> '')
SELECT country, email_domain, rows, country_rows FROM (
  SELECT *, sum(rows) OVER (PARTITION BY country) AS country_rows,
         row_number() OVER (PARTITION BY country ORDER BY rows DESC, email_domain ASC) AS rn FROM f)
WHERE rn = 1
