-- U(1, member_id): first 13 hex digits of md5('1|member_id') / 2^52.
SELECT member_id, (('0x' || substr(md5('1|' || member_id), 1, 13))::BIGINT / pow(2, 52)) AS u FROM members
