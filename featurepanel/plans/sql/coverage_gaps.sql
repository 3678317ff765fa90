-- Runs of panel Thursdays on which a member has no activity row with feat_0.
WITH grid AS (SELECT m.member_id, i::INTEGER AS w FROM members m, range(157) t(i)),
seen AS (
  SELECT DISTINCT id AS member_id, ((date_from - DATE '2020-12-24') // 7)::INTEGER AS w
  FROM activity_panel WHERE feat_0 IS NOT NULL AND (date_from - DATE '2020-12-24') % 7 = 0),
missing AS (
  SELECT g.member_id, g.w, g.w - row_number() OVER (PARTITION BY g.member_id ORDER BY g.w) AS run
  FROM grid g ANTI JOIN seen s ON g.member_id = s.member_id AND g.w = s.w)
SELECT member_id, DATE '2020-12-24' + 7 * min(w) AS gap_start, DATE '2020-12-24' + 7 * max(w) AS gap_end,
       count(*) AS weeks, min(w) = 0 AS open_start, max(w) = 156 AS open_end
FROM missing GROUP BY member_id, run
