-- Member x panel-week grid (Thursdays from 2020-12-24, 157 weeks) against activity_panel.feat_0.
WITH grid AS (
  SELECT m.member_id AS id, (DATE '2020-12-24' + (7 * k.i)::INTEGER) AS date_from
  FROM members m, range(157) k(i))
SELECT count(DISTINCT g.id) AS entities,
       count(DISTINCT g.id) FILTER (WHERE a.feat_0 IS NULL) AS entities_missing,
       count(DISTINCT g.id) FILTER (WHERE a.feat_0 IS NOT NULL) AS entities_present,
       sum(CASE WHEN a.feat_0 IS NULL THEN 1 ELSE 0 END)::BIGINT AS rows_missing,
       sum(CASE WHEN a.feat_0 IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS rows_present
FROM grid g
LEFT JOIN activity_panel a ON g.id = a.id AND g.date_from = a.date_from
