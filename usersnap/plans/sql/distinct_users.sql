-- Distinct non-NULL id texts over every landed record.
SELECT count(DISTINCT id) AS users FROM user_records
