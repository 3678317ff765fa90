-- feat_i = U(i+1, member_id) * 100(i+1), U(s, k) = first 13 hex of md5('s|k') / 2^52.
SELECT member_id,
       (('0x' || substr(md5('1|' || member_id), 1, 13))::BIGINT / pow(2, 52)) * 100 AS feat_0,
       (('0x' || substr(md5('2|' || member_id), 1, 13))::BIGINT / pow(2, 52)) * 200 AS feat_1,
       (('0x' || substr(md5('3|' || member_id), 1, 13))::BIGINT / pow(2, 52)) * 300 AS feat_2
FROM members
