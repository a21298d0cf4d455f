-- The 200 most important features, ranked by importance descending, then name.
SELECT CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank, feature, importance
FROM feature_importance QUALIFY rank <= 200
