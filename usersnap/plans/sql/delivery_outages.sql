-- Runs of failed landings per shard, numbered by the landings since the last good one.
WITH files AS (
  SELECT *, regexp_replace(split_part(file_name, '/', -1), '-retry[0-9]+(\.json)$', '\1') AS shard,
    http_status = 200 AND layout IS NOT NULL AS good,
    CASE WHEN http_status <> 200 THEN 'http'
         WHEN regexp_full_match(body, '\s*(\[\])?\s*') AND (body = '' OR contains(body, '[]')) THEN 'empty'
         ELSE 'malformed' END AS fault
  FROM landed_files),
placed AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY shard, good ORDER BY landed_at, landing_id) AS run FROM files
  WINDOW w AS (PARTITION BY shard ORDER BY landed_at, landing_id)),
runs AS (
  SELECT shard, run, min_by(landing_id, (landed_at, landing_id)) AS first_landing_id, min(landed_at) AS started_at,
    max(landed_at) AS ended_at, max((landed_at, landing_id)) AS last_one, count(*) AS failures, list_sort(list(DISTINCT fault)) AS faults
  FROM placed WHERE NOT good GROUP BY 1, 2)
SELECT first_landing_id, shard, started_at, failures, faults,
  (SELECT min(f.landed_at) FROM files f WHERE f.shard = runs.shard AND f.good AND (f.landed_at, f.landing_id) > runs.last_one) AS recovered_at,
  (SELECT count(DISTINCT p.snapshot_day) FROM placed p WHERE p.shard = runs.shard AND p.run = runs.run AND NOT p.good
     AND NOT EXISTS (SELECT 1 FROM files f WHERE f.shard = p.shard AND f.snapshot_day = p.snapshot_day AND f.good)) AS lost_days
FROM runs
