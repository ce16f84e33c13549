-- Rows and distinct ids per title-cased country.
SELECT CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country, count(*) AS rows, count(DISTINCT id) AS users FROM user_records GROUP BY 1
