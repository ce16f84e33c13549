-- Country frequencies with their 0-based place: count desc, country asc, NULL last.
SELECT (row_number() OVER (ORDER BY freq DESC, country ASC NULLS LAST) - 1)::BIGINT AS position, country, freq
FROM (SELECT CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country, count(*) AS freq FROM user_records GROUP BY 1)
