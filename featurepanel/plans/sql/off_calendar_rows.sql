-- Non-null dates that are not one of the 157 Thursdays from 2020-12-24.
SELECT id, date_from, (((date_from - DATE '2020-12-24') % 7 + 7) % 7)::INT AS days_off
FROM activity_panel
WHERE date_from IS NOT NULL
  AND NOT (date_from BETWEEN DATE '2020-12-24' AND DATE '2023-12-21'
           AND (date_from - DATE '2020-12-24') % 7 = 0)
