-- dd/MM/yyyy reading of the sent date; NULL unless the whole text is a real date.
SELECT landing_id, row_in_file, date AS date_raw, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS date_clean FROM user_records
