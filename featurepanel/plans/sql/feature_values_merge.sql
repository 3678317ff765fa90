-- One row per obs_id: its row with the greatest ingested_at.
SELECT * FROM feature_values
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY ingested_at DESC) = 1
