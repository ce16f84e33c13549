-- Every day's snapshot from each shard's last good delivery, cleaned.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
good AS (
  SELECT *, regexp_replace(regexp_extract(file_name, '[^/]*$'), '-retry[0-9]+\.json$', '.json') AS shard
  FROM eff WHERE landing_id IN (SELECT landing_id FROM user_records)),
source AS (
  SELECT d.snapshot_day, g.shard, max(g.snapshot_day) AS source_day
  FROM (SELECT DISTINCT snapshot_day FROM landed_files) d JOIN good g ON g.snapshot_day <= d.snapshot_day GROUP BY ALL)
SELECT s.snapshot_day, s.source_day, file_name, row_in_file, CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date, email, first_name, gender, id,
       ip_address, last_name, CASE WHEN regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') OR regexp_full_match(ip_address, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}') THEN 'valid' ELSE 'invalid' END AS ip_validity
FROM source s JOIN good g ON g.shard = s.shard AND g.snapshot_day = s.source_day JOIN user_records r USING (landing_id)
