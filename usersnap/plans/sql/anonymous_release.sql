-- Groups of five users and more, from months to no date and no gender; each level groups what is left.
WITH eff AS (
  SELECT landing_id, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)),
latest AS (SELECT * FROM recs WHERE snapshot_day = (SELECT max(snapshot_day) FROM eff)),
left_0 AS (SELECT nullif(trim(lower(country), ' '), '') AS country, nullif(trim(lower(gender), ' '), '') AS gender, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d, id FROM latest),
seen_1 AS (SELECT *, gender AS told, CAST(date_trunc('month', d) AS DATE) AS period, count(DISTINCT id) OVER (PARTITION BY country, gender, CAST(date_trunc('month', d) AS DATE)) AS users FROM left_0),
left_1 AS (SELECT country, gender, d, id FROM seen_1 WHERE users < 5),
seen_2 AS (SELECT *, gender AS told, CAST(date_trunc('year', d) AS DATE) AS period, count(DISTINCT id) OVER (PARTITION BY country, gender, CAST(date_trunc('year', d) AS DATE)) AS users FROM left_1),
left_2 AS (SELECT country, gender, d, id FROM seen_2 WHERE users < 5),
seen_3 AS (SELECT *, gender AS told, CAST(date_trunc('decade', d) AS DATE) AS period, count(DISTINCT id) OVER (PARTITION BY country, gender, CAST(date_trunc('decade', d) AS DATE)) AS users FROM left_2),
left_3 AS (SELECT country, gender, d, id FROM seen_3 WHERE users < 5),
seen_4 AS (SELECT *, gender AS told, CAST(NULL AS DATE) AS period, count(DISTINCT id) OVER (PARTITION BY country, gender, CAST(NULL AS DATE)) AS users FROM left_3),
left_4 AS (SELECT country, gender, d, id FROM seen_4 WHERE users < 5),
seen_5 AS (SELECT *, CAST(NULL AS VARCHAR) AS told, CAST(NULL AS DATE) AS period, count(DISTINCT id) OVER (PARTITION BY country, CAST(NULL AS VARCHAR), CAST(NULL AS DATE)) AS users FROM left_4),
left_5 AS (SELECT country, gender, d, id FROM seen_5 WHERE users < 5)
SELECT 1 AS level, country, told AS gender, period AS period_start, users, count(*) AS rows FROM seen_1 WHERE users >= 5 GROUP BY ALL
UNION ALL
SELECT 2 AS level, country, told AS gender, period AS period_start, users, count(*) AS rows FROM seen_2 WHERE users >= 5 GROUP BY ALL
UNION ALL
SELECT 3 AS level, country, told AS gender, period AS period_start, users, count(*) AS rows FROM seen_3 WHERE users >= 5 GROUP BY ALL
UNION ALL
SELECT 4 AS level, country, told AS gender, period AS period_start, users, count(*) AS rows FROM seen_4 WHERE users >= 5 GROUP BY ALL
UNION ALL
SELECT 5 AS level, country, told AS gender, period AS period_start, users, count(*) AS rows FROM seen_5 WHERE users >= 5 GROUP BY ALL
