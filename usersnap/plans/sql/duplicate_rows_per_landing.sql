-- Rows, distinct records and repeats per landing.
WITH p AS (SELECT landing_id, country, date, email, first_name, gender, id, ip_address, last_name, count(*) AS n
           FROM user_records GROUP BY ALL)
SELECT landing_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated_rows FROM p GROUP BY 1
