-- Distinct ids, and top and bottom country and domain groups of the stored table.
WITH k AS (SELECT id, country, regexp_extract(email, '@([^.]+)\.', 1) AS email_domain FROM stored_users),
g AS (
  SELECT 'country' AS section, country AS label, count(*) AS value FROM k GROUP BY 2
  UNION ALL
  SELECT 'email_domain', email_domain, count(*) FROM k GROUP BY 2),
o AS (SELECT *, (row_number() OVER (PARTITION BY section ORDER BY value DESC, label ASC NULLS LAST) - 1)::BIGINT AS position,
             count(*) OVER (PARTITION BY section) AS groups FROM g)
SELECT 'users' AS section, NULL::VARCHAR AS extreme, NULL::BIGINT AS position, NULL::VARCHAR AS label, count(DISTINCT id) AS value FROM k
UNION ALL
SELECT section, 'top', position, label, value FROM o WHERE position = 0
UNION ALL
SELECT section, 'bottom', position, label, value FROM o WHERE position = groups - 1
