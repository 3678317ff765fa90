-- One row per distinct (obs_id, ingested_at); such rows are copies.
SELECT * FROM feature_values
QUALIFY row_number() OVER (PARTITION BY obs_id, ingested_at) = 1
