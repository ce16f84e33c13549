-- Rows per first domain label after '@'.
SELECT regexp_extract(email, '@([^.]+)\.', 1) AS email_domain, count(*) AS count FROM user_records GROUP BY 1
