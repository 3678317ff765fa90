-- Per observation: normalised feature name, UTC date and its ISO week-year and week.
SELECT obs_id, member_id, lower(trim(feature, ' ' || chr(9))) AS feature_key,
       (obs_ts AT TIME ZONE 'UTC')::DATE AS obs_date,
       isoyear((obs_ts AT TIME ZONE 'UTC')::DATE)::INT AS year,
       weekofyear((obs_ts AT TIME ZONE 'UTC')::DATE)::INT AS weekofyear,
       value
FROM feature_values
