-- After each day of landings: a full audit of every registered feature over the
-- latest good version of each observation known by then.
WITH j AS (
  SELECT *, lower(trim(feature, ' ' || chr(9))) AS feature_key, (ingested_at AT TIME ZONE 'UTC')::DATE AS landed FROM feature_values),
days AS (SELECT DISTINCT landed AS day FROM j),
good AS (
  SELECT DISTINCT obs_id, member_id, feature_key, value, ingested_at, landed FROM j
  WHERE member_id IS NOT NULL AND feature_key IN (SELECT feature FROM feature_specs)
    AND obs_ts >= TIMESTAMPTZ '2020-12-24 00:00:00+00' AND obs_ts < TIMESTAMPTZ '2023-12-28 00:00:00+00'),
spans AS (
  SELECT *, lead(landed) OVER (PARTITION BY obs_id ORDER BY ingested_at) AS replaced FROM good),
counts AS (
  SELECT d.day, s.feature_key, s.member_id, count(*) - count(s.value) AS missing, count(s.value) AS present
  FROM days d JOIN spans s ON s.landed <= d.day AND (s.replaced IS NULL OR s.replaced > d.day)
  WHERE s.member_id IN (SELECT member_id FROM members) GROUP BY ALL),
n AS (SELECT count(*) AS n FROM members),
sums AS (
  SELECT day, feature_key, count(*) AS met, count(*) FILTER (WHERE missing > 0) AS m, count(*) FILTER (WHERE present > 0) AS p,
         sum(missing) AS rm, sum(present) AS rp FROM counts GROUP BY ALL)
SELECT d.day, f.feature, n.n AS entities, (n.n - coalesce(met, 0) + coalesce(m, 0))::BIGINT AS entities_missing, coalesce(p, 0)::BIGINT AS entities_present,
       CASE WHEN n.n > 0 THEN (n.n - coalesce(met, 0) + coalesce(rm, 0))::BIGINT END AS rows_missing,
       CASE WHEN n.n > 0 THEN coalesce(rp, 0)::BIGINT END AS rows_present
FROM days d CROSS JOIN feature_specs f CROSS JOIN n LEFT JOIN sums s ON s.day = d.day AND s.feature_key = f.feature
