-- activity_panel with feat_3 in cents and the next panel week.
SELECT id, gid, date_from, feat_0, feat_1, feat_2, feat_3 * 100 AS feat_3, feat_4,
       (date_from + 7) AS next_week
FROM activity_panel
