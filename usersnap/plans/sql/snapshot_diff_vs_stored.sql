-- Each id as inserted, deleted, updated or unchanged between the stored table and the cleaned latest snapshot.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.file_name, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)), latest AS (SELECT * FROM recs WHERE snapshot_day = (SELECT max(snapshot_day) FROM recs)),
s AS (SELECT DISTINCT country, date, email, first_name, gender, id, ip_address, last_name, ip_validity FROM stored_users WHERE id IS NOT NULL),
n AS (SELECT DISTINCT * FROM (SELECT CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date, email, first_name, gender, id, ip_address, last_name, CASE WHEN regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') OR regexp_full_match(ip_address, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}') THEN 'valid' ELSE 'invalid' END AS ip_validity FROM latest) WHERE id IS NOT NULL),
sc AS (SELECT id, count(*) AS k FROM s GROUP BY 1),
nc AS (SELECT id, count(*) AS k FROM n GROUP BY 1),
inter AS (SELECT s.id, count(*) AS k FROM s JOIN n ON s.id = n.id  AND s.country IS NOT DISTINCT FROM n.country AND s.date IS NOT DISTINCT FROM n.date AND s.email IS NOT DISTINCT FROM n.email AND s.first_name IS NOT DISTINCT FROM n.first_name AND s.gender IS NOT DISTINCT FROM n.gender AND s.ip_address IS NOT DISTINCT FROM n.ip_address AND s.last_name IS NOT DISTINCT FROM n.last_name AND s.ip_validity IS NOT DISTINCT FROM n.ip_validity GROUP BY 1)
SELECT coalesce(sc.id, nc.id) AS id,
       CASE WHEN sc.id IS NULL THEN 'inserted' WHEN nc.id IS NULL THEN 'deleted'
            WHEN sc.k = nc.k AND coalesce(inter.k, 0) = sc.k THEN 'unchanged' ELSE 'updated' END AS change
FROM sc FULL JOIN nc ON sc.id = nc.id LEFT JOIN inter ON inter.id = coalesce(sc.id, nc.id)
