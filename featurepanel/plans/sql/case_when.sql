-- Per member and score pair: the id when feat_1 is missing, and a 0/1 flag.
SELECT m.member_id,
       CASE WHEN s.feat_1 IS NULL THEN m.member_id END AS missing_id,
       (CASE WHEN s.feat_1 IS NULL THEN 1 ELSE 0 END)::INT AS missing_flag
FROM members m LEFT JOIN score_panel s ON m.member_id = s.id
