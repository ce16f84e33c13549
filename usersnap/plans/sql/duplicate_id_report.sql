-- Per day, ids on two or more rows and their distinct records (NULL equal to NULL).
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.file_name, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)),
p AS (SELECT snapshot_day, id, country, date, email, first_name, gender, last_name, ip_address, count(*) AS n
      FROM recs WHERE id IS NOT NULL GROUP BY ALL)
SELECT snapshot_day, id, sum(n)::BIGINT AS rows, count(*) AS distinct_records FROM p GROUP BY 1, 2 HAVING sum(n) >= 2
