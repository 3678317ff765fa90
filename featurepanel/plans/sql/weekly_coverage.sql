-- Per panel week: coverage of feat_0 joined on (id, date_from).
SELECT a.date_from,
       count(DISTINCT a.id) AS entities,
       count(DISTINCT a.id) FILTER (WHERE s.feat_0 IS NOT NULL) AS entities_present,
       sum(CASE WHEN s.feat_0 IS NULL THEN 1 ELSE 0 END)::BIGINT AS rows_missing,
       sum(CASE WHEN s.feat_0 IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS rows_present
FROM activity_panel a
LEFT JOIN score_panel s ON a.id = s.id AND a.date_from = s.date_from
WHERE a.date_from IS NOT NULL
GROUP BY a.date_from
