-- One coverage report per score feature, joined on id alone.
SELECT 'feat_0' AS feature,
       count(DISTINCT a.id) AS entities,
       count(DISTINCT a.id) FILTER (WHERE s.feat_0 IS NULL) AS entities_missing,
       count(DISTINCT a.id) FILTER (WHERE s.feat_0 IS NOT NULL) AS entities_present,
       sum(CASE WHEN s.feat_0 IS NULL THEN 1 ELSE 0 END)::BIGINT AS rows_missing,
       sum(CASE WHEN s.feat_0 IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS rows_present
FROM activity_panel a LEFT JOIN score_panel s ON a.id = s.id
UNION ALL
SELECT 'feat_1' AS feature,
       count(DISTINCT a.id),
       count(DISTINCT a.id) FILTER (WHERE s.feat_1 IS NULL),
       count(DISTINCT a.id) FILTER (WHERE s.feat_1 IS NOT NULL),
       sum(CASE WHEN s.feat_1 IS NULL THEN 1 ELSE 0 END)::BIGINT,
       sum(CASE WHEN s.feat_1 IS NOT NULL THEN 1 ELSE 0 END)::BIGINT
FROM activity_panel a LEFT JOIN score_panel s ON a.id = s.id
