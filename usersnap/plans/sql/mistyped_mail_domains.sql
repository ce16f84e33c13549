-- Domains with a near domain of at least five times their users; all pairs are compared.
WITH sent AS (
  SELECT trim(lower(split_part(email, '@', -1)), ' ') AS domain, id FROM user_records
  WHERE id IS NOT NULL AND contains(email, '@')),
counts AS (SELECT domain, count(DISTINCT id) AS users FROM sent WHERE domain <> '' GROUP BY 1)
SELECT a.domain, a.users, b.domain AS suggestion, b.users AS suggestion_users
FROM counts a JOIN counts b ON b.users >= 5 * a.users AND damerau_levenshtein(a.domain, b.domain) = 1
QUALIFY row_number() OVER (PARTITION BY a.domain ORDER BY b.users DESC, b.domain) = 1
