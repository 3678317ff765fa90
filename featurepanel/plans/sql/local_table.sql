-- Every member with the tier of its segment (exact match).
SELECT m.member_id, m.segment, t.tier
FROM members m
LEFT JOIN (VALUES ('consumer', 'bronze'), ('smb', 'silver'), ('enterprise', 'gold')) t(segment, tier)
  ON m.segment = t.segment
