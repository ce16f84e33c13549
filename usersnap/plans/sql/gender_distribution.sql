-- Rows and distinct ids per gender as sent.
SELECT gender, count(*) AS rows, count(DISTINCT id) AS users FROM user_records GROUP BY 1
