-- Every member with the (always NULL) columns of an empty side table.
SELECT member_id, NULL::INTEGER AS name, NULL::DOUBLE AS attr_one, NULL::DOUBLE AS attr_two FROM members
