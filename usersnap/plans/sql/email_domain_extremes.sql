-- First and last domain group in the order count desc, label asc, NULL last.
WITH g AS (SELECT regexp_extract(email, '@([^.]+)\.', 1) AS email_domain, count(*) AS count FROM user_records GROUP BY 1),
o AS (SELECT email_domain, count, (row_number() OVER (ORDER BY count DESC, email_domain ASC NULLS LAST) - 1)::BIGINT AS position,
             count(*) OVER () AS groups FROM g)
SELECT 'top' AS extreme, position, email_domain, count FROM o WHERE position = 0
UNION ALL
SELECT 'bottom' AS extreme, position, email_domain, count FROM o WHERE position = groups - 1
