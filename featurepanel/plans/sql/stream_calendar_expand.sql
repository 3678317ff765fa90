-- Members x the 157 panel Thursdays from 2020-12-24 with ISO keys and hashed features.
WITH cal AS (SELECT (DATE '2020-12-24' + (7 * i)::INTEGER) AS d FROM range(157) t(i))
SELECT member_id, member_id::VARCHAR AS gid, d AS date_from, isoyear(d)::INT AS year, weekofyear(d)::INT AS weekofyear,
       (('0x' || substr(md5('1|' || member_id || '|' || strftime(d, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 100 AS feat_0,
       (('0x' || substr(md5('2|' || member_id || '|' || strftime(d, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 200 AS feat_1,
       (('0x' || substr(md5('3|' || member_id || '|' || strftime(d, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 300 AS feat_2
FROM members, cal
