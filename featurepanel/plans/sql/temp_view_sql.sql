-- Rows and distinct ids per week of activity_panel.
SELECT date_from, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM activity_panel GROUP BY date_from
