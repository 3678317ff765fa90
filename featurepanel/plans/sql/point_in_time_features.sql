-- Scores with the latest value of each feature among the observation versions known at the start of date_from.
WITH j AS (
  SELECT *, lower(trim(feature, ' ' || chr(9))) AS feature_key FROM feature_values),
good AS (
  SELECT * FROM j
  WHERE member_id IS NOT NULL
    AND feature_key IN (SELECT feature FROM feature_specs)
    AND obs_ts >= TIMESTAMPTZ '2020-12-24 00:00:00+00' AND obs_ts < TIMESTAMPTZ '2023-12-28 00:00:00+00'),
asked AS (SELECT DISTINCT id, date_from, (date_from::TIMESTAMP AT TIME ZONE 'UTC') AS t FROM score_panel),
touched AS (
  SELECT DISTINCT a.id, a.t, a.date_from, g.obs_id FROM asked a JOIN good g ON g.member_id = a.id AND g.ingested_at < a.t),
known AS (
  SELECT c.id, c.date_from, c.t, g.* FROM touched c JOIN good g ON g.obs_id = c.obs_id AND g.ingested_at < c.t
  QUALIFY row_number() OVER (PARTITION BY c.id, c.date_from, c.obs_id ORDER BY g.ingested_at DESC) = 1),
latest AS (
  SELECT id, date_from, feature_key, value FROM known
  WHERE member_id = id AND obs_ts < t AND value IS NOT NULL AND NOT isnan(value)
  QUALIFY row_number() OVER (PARTITION BY id, date_from, feature_key ORDER BY obs_ts DESC, obs_id DESC) = 1),
wide AS (
  SELECT id, date_from,
         max(value) FILTER (WHERE feature_key = 'feat_0') AS feat_0, max(value) FILTER (WHERE feature_key = 'feat_1') AS feat_1,
         max(value) FILTER (WHERE feature_key = 'feat_2') AS feat_2, max(value) FILTER (WHERE feature_key = 'feat_3') AS feat_3,
         max(value) FILTER (WHERE feature_key = 'feat_4') AS feat_4
  FROM latest GROUP BY ALL)
SELECT s.id, s.date_from, s.feat_0 AS f_0, s.feat_1 AS f_1, w.feat_0, w.feat_1, w.feat_2, w.feat_3, w.feat_4
FROM score_panel s LEFT JOIN wide w ON s.id = w.id AND s.date_from = w.date_from
