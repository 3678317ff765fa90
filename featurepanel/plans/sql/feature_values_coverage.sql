-- Coverage of the raw feature feat_3 (name trimmed of spaces/tabs, lower-cased) over members.
WITH r AS (
  SELECT member_id, value FROM feature_values
  WHERE lower(trim(feature, ' ' || chr(9))) = 'feat_3')
SELECT count(DISTINCT m.member_id) AS entities,
       count(DISTINCT m.member_id) FILTER (WHERE r.value IS NULL) AS entities_missing,
       count(DISTINCT m.member_id) FILTER (WHERE r.value IS NOT NULL) AS entities_present,
       sum(CASE WHEN r.value IS NULL THEN 1 ELSE 0 END)::BIGINT AS rows_missing,
       sum(CASE WHEN r.value IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS rows_present
FROM members m LEFT JOIN r ON m.member_id = r.member_id
