-- Versions of each id's raw record over consecutive snapshot days.
WITH eff AS (
  SELECT landing_id, file_name, snapshot_day, landed_at FROM landed_files WHERE layout IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, landing_id DESC) = 1),
recs AS (SELECT r.*, e.file_name, e.snapshot_day, e.landed_at FROM user_records r JOIN eff e USING (landing_id)),
days AS (SELECT snapshot_day, row_number() OVER (ORDER BY snapshot_day) AS idx, snapshot_day = max(snapshot_day) OVER () AS is_last
         FROM (SELECT DISTINCT snapshot_day FROM eff)),
st AS (SELECT r.snapshot_day, d.idx, d.is_last, r.id, r.country, r.date, r.email, r.first_name, r.gender, r.ip_address, r.last_name
       FROM recs r JOIN days d USING (snapshot_day) WHERE r.id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY r.snapshot_day, r.id ORDER BY r.landed_at DESC, r.row_in_file DESC, r.landing_id DESC) = 1),
f AS (SELECT *, CASE WHEN lag(idx) OVER w = idx - 1
                      AND {'a': country, 'b': date, 'c': email, 'd': first_name, 'e': gender, 'f': ip_address, 'g': last_name}
                          IS NOT DISTINCT FROM lag({'a': country, 'b': date, 'c': email, 'd': first_name, 'e': gender, 'f': ip_address, 'g': last_name}) OVER w
                     THEN 0 ELSE 1 END AS new_version
      FROM st WINDOW w AS (PARTITION BY id ORDER BY idx)),
v AS (SELECT *, sum(new_version) OVER (PARTITION BY id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS version FROM f)
SELECT id, min(snapshot_day) AS valid_from, max(snapshot_day) AS valid_to, bool_or(is_last) AS is_current,
       first(country) AS country, first(date) AS date, first(email) AS email, first(first_name) AS first_name,
       first(gender) AS gender, first(ip_address) AS ip_address, first(last_name) AS last_name
FROM v GROUP BY id, version
