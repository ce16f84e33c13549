-- Paths landed more than once: first and last landing times and row counts.
WITH c AS (SELECT landing_id, count(*) AS n FROM user_records GROUP BY 1),
l AS (SELECT l.*, coalesce(c.n, 0) AS n FROM landed_files l LEFT JOIN c USING (landing_id))
SELECT file_name, count(*) AS landings, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       arg_min(n, {'t': landed_at, 'i': landing_id}) AS first_rows, arg_max(n, {'t': landed_at, 'i': landing_id}) AS last_rows
FROM l GROUP BY 1 HAVING count(*) >= 2
