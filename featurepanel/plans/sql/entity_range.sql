-- Ids 0..n-1, n = number of members, with their decimal text.
SELECT range AS id, range::VARCHAR AS gid FROM range((SELECT count(*) FROM members))
