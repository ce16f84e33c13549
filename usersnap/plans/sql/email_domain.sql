-- First domain label after '@' of each sent e-mail.
SELECT landing_id, row_in_file, email, regexp_extract(email, '@([^.]+)\.', 1) AS email_domain FROM user_records
