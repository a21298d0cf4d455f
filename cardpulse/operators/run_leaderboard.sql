-- Latest record per branch ranked by AUC (ties by branch), prefix removed, targets flagged.
WITH latest AS (SELECT * FROM run_records QUALIFY row_number() OVER (PARTITION BY branch ORDER BY recorded_at DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY auc_score DESC, branch) AS INTEGER) AS rank,
       regexp_replace(branch, '^exp_', '') AS branch, auc_score AS auc, accuracy_score AS accuracy,
       n_features, train_time_s AS train_s, auc_score > 0.88 AS auc_ok, accuracy_score > 0.80 AS acc_ok
FROM latest
