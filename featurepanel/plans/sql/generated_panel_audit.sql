-- Ids 0..n-1 (n = members) against ids 0..199, each with 157 weekly rows: a shared id gives 157 x 157 pairs.
WITH m AS (SELECT count(*) AS n, least(count(*), 200) AS shared FROM members)
SELECT n AS entities, n - shared AS entities_missing, shared AS entities_present,
       CASE WHEN n > 0 THEN (n - shared) * 157 END AS rows_missing,
       CASE WHEN n > 0 THEN shared * 157 * 157 END AS rows_present
FROM m
