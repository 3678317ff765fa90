-- Coverage of score_panel.feat_0 over activity_panel, joined on id alone.
SELECT count(DISTINCT a.id) AS entities,
       count(DISTINCT a.id) FILTER (WHERE s.f_0 IS NULL) AS entities_missing,
       count(DISTINCT a.id) FILTER (WHERE s.f_0 IS NOT NULL) AS entities_present,
       sum(CASE WHEN s.f_0 IS NULL THEN 1 ELSE 0 END)::BIGINT AS rows_missing,
       sum(CASE WHEN s.f_0 IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS rows_present
FROM activity_panel a
LEFT JOIN (SELECT id, feat_0 AS f_0 FROM score_panel) s ON a.id = s.id
