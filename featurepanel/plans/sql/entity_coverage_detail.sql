-- Per activity member: rows, and joined pairs with a missing / present feat_0.
WITH l AS (SELECT id, count(*) AS left_rows FROM activity_panel WHERE id IS NOT NULL GROUP BY id),
     p AS (SELECT a.id,
                  sum(CASE WHEN s.feat_0 IS NULL THEN 1 ELSE 0 END)::BIGINT AS rows_missing,
                  sum(CASE WHEN s.feat_0 IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS rows_present
           FROM activity_panel a LEFT JOIN score_panel s ON a.id = s.id
           WHERE a.id IS NOT NULL GROUP BY a.id)
SELECT l.id, l.left_rows, p.rows_missing, p.rows_present,
       p.rows_missing > 0 AS has_missing, p.rows_present > 0 AS has_present
FROM l JOIN p USING (id)
