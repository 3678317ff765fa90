-- The feat_0 audit split by the member's trimmed, lower-cased segment.
SELECT lower(trim(m.segment, ' ' || chr(9))) AS segment,
       count(DISTINCT a.id) AS entities,
       count(DISTINCT a.id) FILTER (WHERE s.feat_0 IS NULL) AS entities_missing,
       count(DISTINCT a.id) FILTER (WHERE s.feat_0 IS NOT NULL) AS entities_present,
       sum(CASE WHEN s.feat_0 IS NULL THEN 1 ELSE 0 END)::BIGINT AS rows_missing,
       sum(CASE WHEN s.feat_0 IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS rows_present
FROM activity_panel a
LEFT JOIN members m ON a.id = m.member_id
LEFT JOIN score_panel s ON a.id = s.id
GROUP BY 1
