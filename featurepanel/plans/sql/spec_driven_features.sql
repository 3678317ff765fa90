-- Members x active registered features: U(salt, member_id) * scale.
SELECT m.member_id, s.feature,
       (('0x' || substr(md5(s.salt || '|' || m.member_id), 1, 13))::BIGINT / pow(2, 52)) * s.scale AS value
FROM members m, feature_specs s
WHERE NOT s.retired
