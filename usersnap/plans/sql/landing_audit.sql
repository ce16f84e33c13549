-- Every landing classified, with its record count and late flag.
WITH c AS (SELECT landing_id, count(*) AS n FROM user_records GROUP BY 1)
SELECT l.landing_id, l.file_name, l.snapshot_day,
       CASE WHEN l.http_status <> 200 THEN 'failed'
            WHEN l.layout IS NOT NULL AND l.landed_at = max(l.landed_at) OVER (PARTITION BY l.file_name) THEN 'loaded'
            WHEN l.layout IS NOT NULL THEN 'superseded'
            WHEN l.body = '' OR trim(l.body, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '[]' THEN 'empty'
            ELSE 'malformed' END AS status,
       coalesce(c.n, 0) AS records,
       CAST(timezone('UTC', l.landed_at) AS DATE) > l.snapshot_day AS late
FROM landed_files l LEFT JOIN c USING (landing_id)
