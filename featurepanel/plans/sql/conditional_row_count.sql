-- Member and score pairs with a missing / present feat_0.
SELECT sum(CASE WHEN s.feat_0 IS NULL THEN 1 ELSE 0 END)::BIGINT AS rows_missing,
       sum(CASE WHEN s.feat_0 IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS rows_present
FROM members m LEFT JOIN score_panel s ON m.member_id = s.id
