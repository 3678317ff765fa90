-- Each month's values against those of 2021: greatest distance between the two distribution functions.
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
v AS (
  SELECT feature_key, date_trunc('month', obs_ts AT TIME ZONE 'UTC')::DATE AS month,
         CASE WHEN NOT isnan(value) THEN value END AS value FROM clean),
base AS (SELECT feature_key, value FROM v WHERE year(month) = 2021 AND value IS NOT NULL),
months AS (
  SELECT feature_key, month, count(*) AS n_rows, avg((value IS NULL)::INTEGER) AS missing_share, count(value) AS n_values
  FROM v WHERE year(month) >= 2022 GROUP BY ALL),
sizes AS (SELECT feature_key, count(*) AS n_base FROM base GROUP BY ALL),
points AS (
  SELECT feature_key, month, value, 1 AS own, 0 AS old FROM v WHERE year(month) >= 2022 AND value IS NOT NULL
  UNION ALL
  SELECT b.feature_key, m.month, b.value, 0, 1 FROM base b JOIN months m USING (feature_key)),
sums AS (
  SELECT feature_key, month, sum(own) OVER w AS own, sum(old) OVER w AS old FROM points
  WINDOW w AS (PARTITION BY feature_key, month ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT m.feature_key AS feature, m.month, m.n_rows, m.missing_share,
       max(CASE WHEN n_values > 0 AND n_base > 0 THEN abs(own / n_values - old / n_base) END) AS distance
FROM months m LEFT JOIN sizes USING (feature_key)
LEFT JOIN sums s ON s.feature_key = m.feature_key AND s.month = m.month
GROUP BY ALL
