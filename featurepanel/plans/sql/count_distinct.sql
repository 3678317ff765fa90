-- Distinct non-null members in feature_values.
SELECT count(DISTINCT member_id) AS entities FROM feature_values
