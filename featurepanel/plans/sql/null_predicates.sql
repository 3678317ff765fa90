-- Per member and score pair: feat_1 missing / present.
SELECT m.member_id, s.feat_1 IS NULL AS missing, s.feat_1 IS NOT NULL AS present
FROM members m LEFT JOIN score_panel s ON m.member_id = s.id
