-- Active members (exact match) and their segment.
SELECT member_id, segment FROM members WHERE status = 'active'
