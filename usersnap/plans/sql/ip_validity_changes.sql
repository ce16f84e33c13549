-- Days on which an id's IP validity differs from its previous snapshot day with a row.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)),
st AS (
  SELECT snapshot_day, id,
         CASE WHEN regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
                OR regexp_full_match(ip_address, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}') THEN 'valid' ELSE 'invalid' END AS ip_validity
  FROM recs WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_day, id ORDER BY landed_at DESC, row_in_file DESC, landing_id DESC) = 1),
l AS (SELECT *, lag(ip_validity) OVER (PARTITION BY id ORDER BY snapshot_day) AS previous_validity FROM st)
SELECT snapshot_day, id, previous_validity, ip_validity FROM l
WHERE previous_validity IS NOT NULL AND previous_validity <> ip_validity
