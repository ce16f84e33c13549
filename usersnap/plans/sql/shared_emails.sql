-- Trimmed, lower-cased e-mails used by two or more distinct ids.
WITH k AS (
  SELECT lower(trim(email, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS email_key, id
  FROM user_records WHERE id IS NOT NULL)
SELECT email_key, count(DISTINCT id) AS users FROM k
WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY 1 HAVING count(DISTINCT id) >= 2
