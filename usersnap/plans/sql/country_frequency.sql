-- Rows per title-cased country, NULL a group.
SELECT CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country, count(*) AS freq FROM user_records GROUP BY 1
