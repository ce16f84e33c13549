-- Rows and distinct ids per snapshot day and kind of id text.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.snapshot_day FROM user_records r JOIN eff e USING (landing_id)),
k AS (
  SELECT snapshot_day, id, trim(id) AS t,
         CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(id) AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(TRY_CAST(trim(id) AS HUGEINT) AS VARCHAR) END AS canon
  FROM recs)
SELECT snapshot_day,
       CASE WHEN id IS NULL THEN 'missing'
            WHEN t = '' THEN 'blank'
            WHEN canon IS NOT NULL AND id = canon THEN 'canonical'
            WHEN canon IS NOT NULL AND t = canon THEN 'spaced'
            WHEN canon IS NOT NULL AND starts_with(t, '+') THEN 'signed'
            WHEN canon IS NOT NULL THEN 'padded'
            WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN 'overflow'
            WHEN regexp_full_match(t, '[+-]?[0-9]*\.[0-9]+') THEN 'fractional'
            ELSE 'other' END AS id_kind,
       count(*) AS rows, count(DISTINCT id) AS ids
FROM k GROUP BY 1, 2
