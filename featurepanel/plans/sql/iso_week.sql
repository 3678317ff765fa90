-- ISO week of the UTC date of each observation.
SELECT obs_id, ingested_at, weekofyear((obs_ts AT TIME ZONE 'UTC')::DATE)::INT AS weekofyear
FROM feature_values
