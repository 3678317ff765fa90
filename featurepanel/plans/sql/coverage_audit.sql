-- Coverage of score_panel.feat_1 over activity_panel, joined on id alone.
SELECT count(DISTINCT a.id) AS entities,
       count(DISTINCT a.id) FILTER (WHERE s.f_1 IS NULL) AS entities_missing,
       count(DISTINCT a.id) FILTER (WHERE s.f_1 IS NOT NULL) AS entities_present,
       sum(CASE WHEN s.f_1 IS NULL THEN 1 ELSE 0 END)::BIGINT AS rows_missing,
       sum(CASE WHEN s.f_1 IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS rows_present
FROM activity_panel a
LEFT JOIN (SELECT id, feat_1 AS f_1 FROM score_panel) s ON a.id = s.id
