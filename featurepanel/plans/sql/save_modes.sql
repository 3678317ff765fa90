-- Every member id twice (overwrite, overwrite, append, ignore).
SELECT member_id FROM members UNION ALL SELECT member_id FROM members
