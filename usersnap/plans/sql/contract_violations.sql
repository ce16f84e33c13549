-- Stored rows breaking each declared rule: key null, not an integer, duplicated, and text over its length.
WITH k AS (
  SELECT id, CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(id) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                  THEN TRY_CAST(trim(id) AS HUGEINT) END AS v
  FROM stored_users),
dup AS (SELECT v, count(*) AS n FROM k WHERE v IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
lens AS (UNPIVOT (SELECT country, email, first_name, gender, ip_address, last_name, ip_validity FROM stored_users)
         ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT 'key_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violations FROM k
UNION ALL
SELECT 'key_not_int', 'id', count(*) FILTER (WHERE id IS NOT NULL AND v IS NULL) FROM k
UNION ALL
SELECT 'key_duplicate', 'id', coalesce(sum(n), 0)::BIGINT FROM dup
UNION ALL
SELECT 'too_long', r.column_name, count(l.v) FILTER (WHERE length(l.v) > r.max_length)
FROM column_rules r LEFT JOIN lens l ON l.column_name = r.column_name
WHERE r.declared_type = 'VARCHAR' AND r.max_length IS NOT NULL AND r.column_name <> 'date'
GROUP BY r.column_name
