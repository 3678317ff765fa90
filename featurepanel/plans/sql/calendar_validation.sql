-- First problem of each calendar definition, or ok.
WITH t AS (SELECT cal_name, step_days, trim(start_text, ' ' || chr(9)) AS s, trim(end_text, ' ' || chr(9)) AS e FROM calendars),
p AS (SELECT cal_name, step_days,
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(s, '[0-9]{4}') THEN make_date(s::INT, 1, 1) END AS start_date,
        CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(e, '[0-9]{4}') THEN make_date(e::INT, 1, 1) END AS end_date
      FROM t),
v AS (SELECT cal_name,
        CASE WHEN start_date IS NULL THEN 'bad_start'
             WHEN end_date IS NULL THEN 'bad_end'
             WHEN step_days IS NULL OR step_days < 1 THEN 'bad_step'
             WHEN end_date < start_date THEN 'reversed'
             ELSE 'ok' END AS reason
      FROM p)
SELECT cal_name, reason, reason = 'ok' AS valid FROM v
