-- First and last country group in the order count desc, country asc, NULL last.
WITH g AS (SELECT CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country, count(*) AS freq FROM user_records GROUP BY 1),
o AS (SELECT country, freq, (row_number() OVER (ORDER BY freq DESC, country ASC NULLS LAST) - 1)::BIGINT AS position,
             count(*) OVER () AS groups FROM g)
SELECT 'top' AS extreme, position, country, freq FROM o WHERE position = 0
UNION ALL
SELECT 'bottom' AS extreme, position, country, freq FROM o WHERE position = groups - 1
