-- Facts of each day's report from files landed before the next day, beside those from all files.
WITH files AS (
  SELECT 'final' AS edition, * FROM landed_files
  UNION ALL
  SELECT 'published', * FROM landed_files WHERE epoch_us(landed_at) < epoch_us(CAST(snapshot_day + 1 AS TIMESTAMP))),
eff AS (
  SELECT edition, landing_id, snapshot_day FROM files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY edition, file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
k AS (
  SELECT edition, snapshot_day, id, CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country,
         regexp_extract(email, '@([^.]+)\.', 1) AS email_domain
  FROM user_records JOIN eff USING (landing_id)),
g AS (
  SELECT edition, snapshot_day, 'country' AS section, country AS label, count(*) AS value FROM k GROUP BY ALL
  UNION ALL
  SELECT edition, snapshot_day, 'email_domain', email_domain, count(*) FROM k GROUP BY ALL),
o AS (SELECT *, (row_number() OVER (PARTITION BY edition, snapshot_day, section ORDER BY value DESC, label ASC NULLS LAST) - 1)::BIGINT AS position,
             count(*) OVER (PARTITION BY edition, snapshot_day, section) AS groups FROM g),
facts AS (
  SELECT edition, snapshot_day, 'users' AS section, NULL::VARCHAR AS extreme, NULL::BIGINT AS position, NULL::VARCHAR AS label, count(DISTINCT id) AS value FROM k GROUP BY 1, 2
  UNION ALL
  SELECT edition, snapshot_day, section, 'top', position, label, value FROM o WHERE position = 0
  UNION ALL
  SELECT edition, snapshot_day, section, 'bottom', position, label, value FROM o WHERE position = groups - 1),
p AS (SELECT * FROM facts WHERE edition = 'published'), f AS (SELECT * FROM facts WHERE edition = 'final')
SELECT coalesce(p.snapshot_day, f.snapshot_day) AS snapshot_day, coalesce(p.section, f.section) AS section, coalesce(p.extreme, f.extreme) AS extreme,
       p.label AS published_label, p.position AS published_position, p.value AS published_value, f.label AS final_label, f.position AS final_position, f.value AS final_value,
       p.label IS DISTINCT FROM f.label OR p.position IS DISTINCT FROM f.position OR p.value IS DISTINCT FROM f.value AS corrected
FROM p FULL JOIN f ON p.snapshot_day = f.snapshot_day AND p.section = f.section AND p.extreme IS NOT DISTINCT FROM f.extreme
