-- Every activity row with every score row of its id (unmatched rows once).
SELECT a.id, a.date_from, s.feat_0 AS f_0
FROM activity_panel a LEFT JOIN score_panel s ON a.id = s.id
