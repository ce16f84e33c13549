-- Legacy reading: year-01-day when the text is dd/<00-59>/yyyy with day 01-31.
SELECT landing_id, row_in_file, date AS date_raw,
       CASE WHEN regexp_full_match(date, '(0[1-9]|[12][0-9]|3[01])/[0-5][0-9]/[0-9]{4}')
            THEN make_date(CAST(substr(date, 7, 4) AS INT), 1, CAST(substr(date, 1, 2) AS INT)) END AS date_legacy
FROM user_records
