-- Ids added, removed or with a different set of records against the previous snapshot day.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.file_name, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)),
days AS (SELECT snapshot_day, lag(snapshot_day) OVER (ORDER BY snapshot_day) AS prev_day FROM (SELECT DISTINCT snapshot_day FROM eff)),
pd AS (SELECT DISTINCT snapshot_day, id, country, date, email, first_name, gender, ip_address, last_name FROM recs WHERE id IS NOT NULL),
cnt AS (SELECT snapshot_day, id, count(*) AS n FROM pd GROUP BY 1, 2),
cur AS (SELECT d.snapshot_day, c.id, c.n FROM days d JOIN cnt c ON c.snapshot_day = d.snapshot_day WHERE d.prev_day IS NOT NULL),
prv AS (SELECT d.snapshot_day, c.id, c.n FROM days d JOIN cnt c ON c.snapshot_day = d.prev_day),
inter AS (SELECT d.snapshot_day, a.id, count(*) AS n FROM days d
          JOIN pd a ON a.snapshot_day = d.snapshot_day
          JOIN pd b ON b.snapshot_day = d.prev_day AND b.id = a.id  AND a.country IS NOT DISTINCT FROM b.country AND a.date IS NOT DISTINCT FROM b.date AND a.email IS NOT DISTINCT FROM b.email AND a.first_name IS NOT DISTINCT FROM b.first_name AND a.gender IS NOT DISTINCT FROM b.gender AND a.ip_address IS NOT DISTINCT FROM b.ip_address AND a.last_name IS NOT DISTINCT FROM b.last_name
          GROUP BY 1, 2),
both_ AS (SELECT coalesce(cur.snapshot_day, prv.snapshot_day) AS snapshot_day, coalesce(cur.id, prv.id) AS id, cur.n AS cn, prv.n AS pn
          FROM cur FULL JOIN prv ON cur.snapshot_day = prv.snapshot_day AND cur.id = prv.id)
SELECT b.snapshot_day, b.id, CASE WHEN b.pn IS NULL THEN 'added' WHEN b.cn IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM both_ b LEFT JOIN inter i ON i.snapshot_day = b.snapshot_day AND i.id = b.id
WHERE b.pn IS NULL OR b.cn IS NULL OR b.cn <> b.pn OR coalesce(i.n, 0) <> b.cn
