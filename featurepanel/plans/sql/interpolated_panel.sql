-- The weekly feature panel with holes between observed weeks filled by straight lines.
WITH j AS (
  SELECT *, lower(trim(feature, ' ' || chr(9))) AS feature_key FROM feature_values),
good AS (
  SELECT * FROM j
  WHERE member_id IS NOT NULL
    AND feature_key IN (SELECT feature FROM feature_specs)
    AND obs_ts >= TIMESTAMPTZ '2020-12-24 00:00:00+00' AND obs_ts < TIMESTAMPTZ '2023-12-28 00:00:00+00'),
clean AS (
  SELECT obs_id, member_id, feature_key, obs_ts, value, source, ingested_at FROM good
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) = 1),
obs AS (
  SELECT member_id, feature_key, value,
         DATE '2020-12-24' + (7 * ((((obs_ts AT TIME ZONE 'UTC')::DATE - DATE '2020-12-24') // 7)))::INTEGER AS date_from
  FROM clean WHERE value IS NOT NULL AND NOT isnan(value)),
grid AS (SELECT m.member_id, (DATE '2020-12-24' + (7 * i)::INTEGER) AS date_from FROM members m, range(157) t(i)),
panel AS (SELECT g.member_id, g.date_from,
       avg(o.value) FILTER (WHERE o.feature_key = 'feat_0') AS feat_0,
       avg(o.value) FILTER (WHERE o.feature_key = 'feat_1') AS feat_1,
       avg(o.value) FILTER (WHERE o.feature_key = 'feat_2') AS feat_2,
       avg(o.value) FILTER (WHERE o.feature_key = 'feat_3') AS feat_3,
       avg(o.value) FILTER (WHERE o.feature_key = 'feat_4') AS feat_4
FROM grid g LEFT JOIN obs o ON g.member_id = o.member_id AND g.date_from = o.date_from
GROUP BY g.member_id, g.date_from),
long AS (
  SELECT member_id, date_from, i, x FROM panel,
  LATERAL (VALUES (0, feat_0), (1, feat_1), (2, feat_2), (3, feat_3), (4, feat_4)) t(i, x)),
near AS (
  SELECT *, last_value(CASE WHEN x IS NOT NULL THEN {'d': date_from, 'x': x} END IGNORE NULLS) OVER before AS a,
            first_value(CASE WHEN x IS NOT NULL THEN {'d': date_from, 'x': x} END IGNORE NULLS) OVER after AS b
  FROM long WINDOW before AS (PARTITION BY member_id, i ORDER BY date_from ROWS UNBOUNDED PRECEDING),
                   after AS (PARTITION BY member_id, i ORDER BY date_from ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (
  SELECT member_id, date_from, i,
         CASE WHEN x IS NOT NULL THEN x ELSE a.x + (b.x - a.x) * (date_from - a.d) / (b.d - a.d) END AS x,
         CASE WHEN x IS NOT NULL THEN 0 WHEN a.d IS NOT NULL AND b.d IS NOT NULL THEN (b.d - a.d) // 7 - 1 END AS gap
  FROM near)
SELECT member_id, date_from,
       max(x) FILTER (WHERE i = 0) AS feat_0, max(x) FILTER (WHERE i = 1) AS feat_1, max(x) FILTER (WHERE i = 2) AS feat_2,
       max(x) FILTER (WHERE i = 3) AS feat_3, max(x) FILTER (WHERE i = 4) AS feat_4,
       max(gap) FILTER (WHERE i = 0) AS gap_0, max(gap) FILTER (WHERE i = 1) AS gap_1, max(gap) FILTER (WHERE i = 2) AS gap_2,
       max(gap) FILTER (WHERE i = 3) AS gap_3, max(gap) FILTER (WHERE i = 4) AS gap_4
FROM filled GROUP BY member_id, date_from
