-- Every good observation row (repeats kept), in the clean layout.
SELECT obs_id, member_id, lower(trim(feature, ' ' || chr(9))) AS feature_key, obs_ts, value, source, ingested_at
FROM feature_values
WHERE member_id IS NOT NULL
  AND lower(trim(feature, ' ' || chr(9))) IN (SELECT feature FROM feature_specs)
  AND obs_ts >= TIMESTAMPTZ '2020-12-24 00:00:00+00' AND obs_ts < TIMESTAMPTZ '2023-12-28 00:00:00+00'
