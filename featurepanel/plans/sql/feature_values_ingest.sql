-- Good observations (member, registered feature, obs_ts in [2020-12-24, 2023-12-28) UTC),
-- latest ingested version per obs_id.
WITH j AS (
  SELECT *, lower(trim(feature, ' ' || chr(9))) AS feature_key FROM feature_values),
good AS (
  SELECT * FROM j
  WHERE member_id IS NOT NULL
    AND feature_key IN (SELECT feature FROM feature_specs)
    AND obs_ts >= TIMESTAMPTZ '2020-12-24 00:00:00+00' AND obs_ts < TIMESTAMPTZ '2023-12-28 00:00:00+00'),
clean AS (
  SELECT obs_id, member_id, feature_key, obs_ts, value, source, ingested_at FROM good
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) = 1)
SELECT * FROM clean
