-- Canonical decimal text of each member id and whether the stored gid equals it.
SELECT member_id, member_id::VARCHAR AS gid_text, coalesce(gid = member_id::VARCHAR, false) AS gid_ok
FROM members
