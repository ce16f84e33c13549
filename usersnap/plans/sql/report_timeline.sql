-- The insight report of each arriving file's day, from the files in force at that moment.
WITH l AS (
  SELECT landing_id, snapshot_day, landed_at, lead((landed_at, landing_id)) OVER (PARTITION BY file_name ORDER BY landed_at, landing_id) AS replaced
  FROM landed_files WHERE layout IS NOT NULL),
v AS (
  SELECT a.landing_id AS version, a.snapshot_day, l.landing_id FROM l a JOIN l ON a.snapshot_day = l.snapshot_day
  AND (l.landed_at, l.landing_id) <= (a.landed_at, a.landing_id) AND (l.replaced IS NULL OR l.replaced > (a.landed_at, a.landing_id))),
k AS (
  SELECT version, snapshot_day, id, CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country,
         regexp_extract(email, '@([^.]+)\.', 1) AS email_domain
  FROM user_records JOIN v USING (landing_id)),
g AS (
  SELECT version, snapshot_day, 'country' AS section, country AS label, count(*) AS value FROM k GROUP BY ALL
  UNION ALL
  SELECT version, snapshot_day, 'email_domain', email_domain, count(*) FROM k GROUP BY ALL),
o AS (SELECT *, (row_number() OVER (PARTITION BY version, section ORDER BY value DESC, label ASC NULLS LAST) - 1)::BIGINT AS position,
             count(*) OVER (PARTITION BY version, section) AS groups FROM g)
SELECT version AS landing_id, snapshot_day, 'users' AS section, NULL::VARCHAR AS extreme, NULL::BIGINT AS position, NULL::VARCHAR AS label, count(DISTINCT id) AS value FROM k GROUP BY 1, 2
UNION ALL
SELECT version, snapshot_day, section, 'top', position, label, value FROM o WHERE position = 0
UNION ALL
SELECT version, snapshot_day, section, 'bottom', position, label, value FROM o WHERE position = groups - 1
