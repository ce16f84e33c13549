-- Sent country beside its title-cased form.
SELECT landing_id, row_in_file, country AS country_raw, CASE WHEN country IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(country), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS country_clean FROM user_records
