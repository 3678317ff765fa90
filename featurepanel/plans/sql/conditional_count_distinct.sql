-- Members with at least one missing / present observation value.
SELECT count(DISTINCT m.member_id) FILTER (WHERE f.value IS NULL) AS entities_missing,
       count(DISTINCT m.member_id) FILTER (WHERE f.value IS NOT NULL) AS entities_present
FROM members m LEFT JOIN feature_values f ON m.member_id = f.member_id
