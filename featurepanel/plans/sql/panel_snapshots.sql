-- The weekly feature panel over what had landed by the end of December 2022.
WITH j AS (
  SELECT *, lower(trim(feature, ' ' || chr(9))) AS feature_key FROM feature_values),
good AS (
  SELECT * FROM j
  WHERE member_id IS NOT NULL AND ingested_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
    AND feature_key IN (SELECT feature FROM feature_specs)
    AND obs_ts >= TIMESTAMPTZ '2020-12-24 00:00:00+00' AND obs_ts < TIMESTAMPTZ '2023-12-28 00:00:00+00'),
clean AS (
  SELECT obs_id, member_id, feature_key, obs_ts, value, source, ingested_at FROM good
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) = 1),
obs AS (
  SELECT member_id, feature_key, value,
         DATE '2020-12-24' + (7 * ((((obs_ts AT TIME ZONE 'UTC')::DATE - DATE '2020-12-24') // 7)))::INTEGER AS date_from
  FROM clean WHERE value IS NOT NULL AND NOT isnan(value)),
grid AS (SELECT m.member_id, (DATE '2020-12-24' + (7 * i)::INTEGER) AS date_from FROM members m, range(157) t(i))
SELECT g.member_id, g.date_from,
       avg(o.value) FILTER (WHERE o.feature_key = 'feat_0') AS feat_0,
       avg(o.value) FILTER (WHERE o.feature_key = 'feat_1') AS feat_1,
       avg(o.value) FILTER (WHERE o.feature_key = 'feat_2') AS feat_2,
       avg(o.value) FILTER (WHERE o.feature_key = 'feat_3') AS feat_3,
       avg(o.value) FILTER (WHERE o.feature_key = 'feat_4') AS feat_4
FROM grid g LEFT JOIN obs o ON g.member_id = o.member_id AND g.date_from = o.date_from
GROUP BY g.member_id, g.date_from
