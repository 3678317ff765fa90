-- Panel key of each activity_panel row.
SELECT id, date_from, id::VARCHAR AS gid, isoyear(date_from)::INT AS year,
       weekofyear(date_from)::INT AS weekofyear
FROM activity_panel
