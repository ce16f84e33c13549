-- Declared columns in position order with the types the clean job writes.
SELECT column_name, position, CASE WHEN column_name = 'date' THEN 'date' ELSE 'string' END AS data_type FROM column_rules
