-- score_panel rows with a non-null id that no member has.
SELECT id, date_from, feat_0, feat_1 FROM score_panel s
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = s.id)
