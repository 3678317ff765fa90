-- Ids 0..n-1 (n = members) x weekly dates 1984-01-01..1986-12-28 with ISO week,
-- per-id index by (ISO week, date) and feat_i = U(i+1, id|date) * 100(i+1), where
-- U(s, k) = first 13 hex digits of md5('s|k') / 2^52.
WITH ids AS (SELECT range AS id FROM range((SELECT count(*) FROM members))),
     cal AS (SELECT (DATE '1984-01-01' + (7 * i)::INTEGER) AS d FROM range(157) t(i)),
     p AS (SELECT id, id::VARCHAR AS gid, d AS date_from, weekofyear(d)::INT AS weekofyear FROM ids, cal)
SELECT id, gid, date_from, weekofyear,
       (row_number() OVER (PARTITION BY gid ORDER BY weekofyear, date_from))::INT AS idx,
       (('0x' || substr(md5('1|' || id || '|' || strftime(date_from, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 100 AS feat_0,
       (('0x' || substr(md5('2|' || id || '|' || strftime(date_from, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 200 AS feat_1,
       (('0x' || substr(md5('3|' || id || '|' || strftime(date_from, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 300 AS feat_2,
       (('0x' || substr(md5('4|' || id || '|' || strftime(date_from, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 400 AS feat_3,
       (('0x' || substr(md5('5|' || id || '|' || strftime(date_from, '%Y-%m-%d')), 1, 13))::BIGINT / pow(2, 52)) * 500 AS feat_4
FROM p
