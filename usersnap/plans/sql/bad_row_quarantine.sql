-- Rule reasons of every row of the newest snapshot.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.file_name, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)), latest AS (SELECT * FROM recs WHERE snapshot_day = (SELECT max(snapshot_day) FROM recs)),
k AS (SELECT *, CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') AND TRY_CAST(trim(id) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(trim(id) AS HUGEINT) END AS v FROM latest),
dup AS (SELECT v FROM k WHERE v IS NOT NULL GROUP BY v HAVING count(*) >= 2),
r AS (
  SELECT file_name, row_in_file, list_sort(list_distinct(list_filter([
           CASE WHEN id IS NULL THEN 'key_null' END,
           CASE WHEN id IS NOT NULL AND v IS NULL THEN 'key_not_int' END,
           CASE WHEN v IN (SELECT v FROM dup) THEN 'key_duplicate' END,
           CASE WHEN length(country) > (SELECT max_length FROM column_rules WHERE column_name = 'country') THEN 'too_long:country' END, CASE WHEN length(email) > (SELECT max_length FROM column_rules WHERE column_name = 'email') THEN 'too_long:email' END, CASE WHEN length(first_name) > (SELECT max_length FROM column_rules WHERE column_name = 'first_name') THEN 'too_long:first_name' END, CASE WHEN length(gender) > (SELECT max_length FROM column_rules WHERE column_name = 'gender') THEN 'too_long:gender' END, CASE WHEN length(ip_address) > (SELECT max_length FROM column_rules WHERE column_name = 'ip_address') THEN 'too_long:ip_address' END, CASE WHEN length(last_name) > (SELECT max_length FROM column_rules WHERE column_name = 'last_name') THEN 'too_long:last_name' END
         ], lambda x: x IS NOT NULL))) AS reasons
  FROM k)
SELECT file_name, row_in_file, len(reasons) = 0 AS accepted, reasons FROM r
