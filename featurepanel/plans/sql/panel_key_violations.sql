-- (id, date_from) groups with more than one row; versions compare all columns.
WITH v AS (SELECT id, date_from, count(*) AS c FROM activity_panel
           WHERE id IS NOT NULL AND date_from IS NOT NULL
           GROUP BY id, gid, date_from, feat_0, feat_1, feat_2, feat_3, feat_4)
SELECT id, date_from, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM v GROUP BY id, date_from HAVING sum(c) > 1
