-- Pearson correlation of every two activity features over rows that have both.
WITH long AS (
  SELECT r, i, x FROM (SELECT row_number() OVER () AS r, * FROM activity_panel),
  LATERAL (VALUES (0, feat_0), (1, feat_1), (2, feat_2), (3, feat_3), (4, feat_4)) t(i, x)
  WHERE x IS NOT NULL AND NOT isnan(x)),
pairs AS (SELECT a.i, b.i AS j, a.x, b.x AS y FROM long a JOIN long b ON a.r = b.r AND a.i < b.i)
SELECT 'feat_' || p.i AS feature_a, 'feat_' || p.j AS feature_b, count(q.x) AS n_rows,
       CASE WHEN min(q.x) < max(q.x) AND min(q.y) < max(q.y) THEN corr(q.x, q.y) END AS correlation
FROM (SELECT i, j FROM range(5) s(i), range(5) t(j) WHERE i < j) p LEFT JOIN pairs q ON p.i = q.i AND p.j = q.j
GROUP BY p.i, p.j
