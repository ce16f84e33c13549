-- Share of invalid IP addresses per title-cased country.
WITH v AS (SELECT CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country, CASE WHEN regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') OR regexp_full_match(ip_address, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}') THEN 'valid' ELSE 'invalid' END AS ip_validity FROM user_records)
SELECT country, count(*) AS rows, count(*) FILTER (WHERE ip_validity = 'valid') AS valid_rows,
       count(*) FILTER (WHERE ip_validity = 'invalid') AS invalid_rows,
       (count(*) FILTER (WHERE ip_validity = 'invalid'))::DOUBLE / count(*) AS invalid_share
FROM v GROUP BY 1
