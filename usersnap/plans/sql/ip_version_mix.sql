-- Rows per snapshot day and IP kind.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.file_name, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id))
SELECT snapshot_day,
       CASE WHEN ip_address IS NULL THEN 'missing'
            WHEN regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN 'ipv4'
            WHEN regexp_full_match(ip_address, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}') THEN 'ipv6'
            ELSE 'invalid' END AS ip_kind,
       count(*) AS rows
FROM recs GROUP BY 1, 2
