-- Per snapshot day: ids present, new, lost and kept against the previous snapshot day.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.file_name, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)),
days AS (SELECT snapshot_day, lag(snapshot_day) OVER (ORDER BY snapshot_day) AS prev_day FROM (SELECT DISTINCT snapshot_day FROM eff)),
p AS (SELECT DISTINCT snapshot_day, id FROM recs WHERE id IS NOT NULL)
SELECT d.snapshot_day,
  (SELECT count(*) FROM p WHERE p.snapshot_day = d.snapshot_day) AS users,
  (SELECT count(*) FROM p WHERE p.snapshot_day = d.snapshot_day
     AND NOT EXISTS (SELECT 1 FROM p q WHERE q.snapshot_day = d.prev_day AND q.id = p.id)) AS new_users,
  (SELECT count(*) FROM p q WHERE q.snapshot_day = d.prev_day
     AND NOT EXISTS (SELECT 1 FROM p WHERE p.snapshot_day = d.snapshot_day AND p.id = q.id)) AS lost_users,
  (SELECT count(*) FROM p WHERE p.snapshot_day = d.snapshot_day
     AND EXISTS (SELECT 1 FROM p q WHERE q.snapshot_day = d.prev_day AND q.id = p.id)) AS kept_users
FROM days d
