-- Per non-null member: rows, rows with a NULL value, rows with a value.
SELECT member_id, count(*) AS n_rows, count(*) - count(value) AS n_missing, count(value) AS n_present
FROM feature_values WHERE member_id IS NOT NULL GROUP BY member_id
