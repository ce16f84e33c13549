-- Stored rows with the one date their user's records send for a January date's year and day of month.
WITH sent AS (
  SELECT DISTINCT id, CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS sent FROM user_records WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')),
candidates AS (SELECT id, year(sent) AS y, day(sent) AS d, count(*) AS n, min(sent) AS sent FROM sent WHERE sent IS NOT NULL AND id IS NOT NULL GROUP BY ALL)
SELECT country, CASE WHEN month(s.date) = 1 AND n = 1 THEN sent ELSE s.date END AS date, email, first_name, gender, s.id, ip_address, last_name, ip_validity,
       CASE WHEN s.date IS NULL OR month(s.date) <> 1 THEN 'kept' WHEN n = 1 THEN 'repaired' WHEN n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
FROM stored_users s LEFT JOIN candidates c ON c.id = s.id AND c.y = year(s.date) AND c.d = day(s.date)
