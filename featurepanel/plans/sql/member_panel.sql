-- Members x the 157 panel Thursdays from 2020-12-24 with the panel key, index and
-- feat_i = U(i+1, member_id|date) * 100(i+1), U(s, k) = first 13 hex of md5('s|k') / 2^52.
WITH cal AS (SELECT (DATE '2020-12-24' + (7 * i)::INTEGER) AS d FROM range(157) t(i)),
     p AS (SELECT member_id, d AS date_from FROM members, cal)
SELECT member_id, member_id::VARCHAR AS gid, date_from,
       isoyear(date_from)::INT AS year, weekofyear(date_from)::INT AS weekofyear,
       (row_number() OVER (PARTITION BY member_id ORDER BY weekofyear(date_from), date_from))::INT AS idx,
       (('0x' || substr(md5('1|' || member_id || '|' || strftime(date_from, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 100 AS feat_0,
       (('0x' || substr(md5('2|' || member_id || '|' || strftime(date_from, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 200 AS feat_1,
       (('0x' || substr(md5('3|' || member_id || '|' || strftime(date_from, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 300 AS feat_2
FROM p
