-- The newest snapshot with unusable values replaced by the person's newest usable ones, then cleaned.
WITH eff AS (
  SELECT landing_id, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)),
latest AS (SELECT * FROM recs WHERE snapshot_day = (SELECT max(snapshot_day) FROM eff)),
persons AS (
  SELECT id, first_name, last_name,
    arg_max(country, (snapshot_day, landed_at, landing_id, row_in_file)) FILTER (WHERE trim(country, ' ') <> '') AS last_country,
    arg_max(date, (snapshot_day, landed_at, landing_id, row_in_file)) FILTER (WHERE (CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END) IS NOT NULL) AS last_date,
    arg_max(email, (snapshot_day, landed_at, landing_id, row_in_file)) FILTER (WHERE trim(email, ' ') <> '') AS last_email,
    arg_max(gender, (snapshot_day, landed_at, landing_id, row_in_file)) FILTER (WHERE trim(gender, ' ') <> '') AS last_gender,
    arg_max(ip_address, (snapshot_day, landed_at, landing_id, row_in_file)) FILTER (WHERE (regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') OR regexp_full_match(ip_address, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}'))) AS last_ip_address
  FROM recs WHERE id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY ALL),
judged AS (SELECT *,
    coalesce(trim(country, ' ') <> '', false) AS ok_country,
    coalesce((CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END) IS NOT NULL, false) AS ok_date,
    coalesce(trim(email, ' ') <> '', false) AS ok_email,
    coalesce(trim(gender, ' ') <> '', false) AS ok_gender,
    coalesce((regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') OR regexp_full_match(ip_address, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}')), false) AS ok_ip_address
  FROM latest),
filled AS (
  SELECT landing_id, row_in_file, first_name, id, last_name, CASE WHEN ok_country OR last_country IS NULL THEN country ELSE last_country END AS country, CASE WHEN ok_date OR last_date IS NULL THEN date ELSE last_date END AS date, CASE WHEN ok_email OR last_email IS NULL THEN email ELSE last_email END AS email, CASE WHEN ok_gender OR last_gender IS NULL THEN gender ELSE last_gender END AS gender, CASE WHEN ok_ip_address OR last_ip_address IS NULL THEN ip_address ELSE last_ip_address END AS ip_address,
    list_filter([CASE WHEN NOT ok_country AND last_country IS NOT NULL THEN 'country' END, CASE WHEN NOT ok_date AND last_date IS NOT NULL THEN 'date' END, CASE WHEN NOT ok_email AND last_email IS NOT NULL THEN 'email' END, CASE WHEN NOT ok_gender AND last_gender IS NOT NULL THEN 'gender' END, CASE WHEN NOT ok_ip_address AND last_ip_address IS NOT NULL THEN 'ip_address' END], lambda n: n IS NOT NULL) AS filled
  FROM judged LEFT JOIN persons USING (id, first_name, last_name))
SELECT landing_id, row_in_file, CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date, email, first_name, gender, id, ip_address, last_name,
  CASE WHEN regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') OR regexp_full_match(ip_address, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}') THEN 'valid' ELSE 'invalid' END AS ip_validity, filled
FROM filled
