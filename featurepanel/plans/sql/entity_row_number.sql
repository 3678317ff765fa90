-- Per member (NULL ids together): position by ISO week of the UTC date, then time, id, ingestion.
SELECT obs_id, member_id, ingested_at,
       (row_number() OVER (PARTITION BY member_id ORDER BY
          weekofyear((obs_ts AT TIME ZONE 'UTC')::DATE), obs_ts, obs_id, ingested_at))::INT AS idx
FROM feature_values
