-- Cohorts by first snapshot day and how many of their ids each later snapshot day has.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.file_name, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)),
days AS (SELECT DISTINCT snapshot_day FROM eff),
p AS (SELECT DISTINCT snapshot_day, id FROM recs WHERE id IS NOT NULL),
c AS (SELECT id, min(snapshot_day) AS cohort_day FROM p GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY 1),
pres AS (SELECT c.cohort_day, p.snapshot_day, count(*) AS present_users FROM p JOIN c USING (id) GROUP BY 1, 2)
SELECT s.cohort_day, d.snapshot_day, s.cohort_users, coalesce(pres.present_users, 0) AS present_users
FROM sizes s JOIN days d ON d.snapshot_day >= s.cohort_day
LEFT JOIN pres ON pres.cohort_day = s.cohort_day AND pres.snapshot_day = d.snapshot_day
