-- Rows per source of feature_values, NULL as its own group.
SELECT source, count(*) AS n FROM feature_values GROUP BY source
