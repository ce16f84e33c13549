-- The ten most frequent domain labels.
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY count DESC, email_domain ASC NULLS LAST) - 1)::BIGINT AS position, email_domain, count
  FROM (SELECT regexp_extract(email, '@([^.]+)\.', 1) AS email_domain, count(*) AS count FROM user_records GROUP BY 1))
WHERE position < 10
