-- The first five members by member_id.
SELECT member_id, gid FROM members ORDER BY member_id LIMIT 5
