-- Days whose rows leave the band of +-20 % around the mean of the seven previous snapshot days.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.file_name, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)),
d AS (SELECT snapshot_day, count(*) AS rows FROM recs GROUP BY 1),
m AS (SELECT snapshot_day, rows,
             CASE WHEN count(*) OVER w = 7 THEN avg(rows) OVER w END AS trailing_mean
      FROM d WINDOW w AS (ORDER BY snapshot_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT snapshot_day, rows, trailing_mean,
       coalesce(rows < 0.8 * trailing_mean OR rows > 1.2 * trailing_mean, false) AS anomalous
FROM m
