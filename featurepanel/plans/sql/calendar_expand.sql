-- Every member repeated for the 157 weekly dates from 1984-01-01, with ISO week.
SELECT m.member_id, m.gid, (DATE '1984-01-01' + (7 * i)::INTEGER) AS date_from,
       weekofyear(DATE '1984-01-01' + (7 * i)::INTEGER)::INT AS weekofyear
FROM members m, range(157) t(i)
