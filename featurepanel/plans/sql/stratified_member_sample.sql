-- The 100 members of each segment with the smallest hash, their weights and rows.
WITH u AS (
  SELECT member_id, lower(trim(segment, ' ' || chr(9))) AS segment,
         ('0x' || substr(md5('1|' || member_id), 1, 13))::BIGINT / pow(2, 52) AS u FROM members),
taken AS (
  SELECT *, count(*) OVER (PARTITION BY segment) AS n FROM u
  QUALIFY row_number() OVER (PARTITION BY segment ORDER BY u, member_id) <= 100)
SELECT member_id, segment, n / least(n, 100) AS weight,
       (SELECT count(*) FROM activity_panel WHERE id = t.member_id) AS activity_rows,
       (SELECT count(*) FROM score_panel WHERE id = t.member_id) AS score_rows,
       (SELECT count(*) FROM feature_values f WHERE f.member_id = t.member_id) AS value_rows
FROM taken t
