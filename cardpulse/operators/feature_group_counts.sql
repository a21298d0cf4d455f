-- Selected (top 200) features per feature group, by name pattern; empty groups give 0.
WITH top AS (SELECT feature FROM feature_importance ORDER BY importance DESC, feature LIMIT 200),
hol AS (SELECT 'hd_' || name || '_' || s AS f FROM holiday_dates, (VALUES ('mean'), ('std'), ('near7')) x(s)),
g AS (SELECT CASE
        WHEN feature IN ('pos_min', 'pos_max', 'pos_median', 'neg_min', 'neg_max', 'neg_median')
             OR regexp_full_match(feature, 'hour_share_([0-9]|1[0-9]|2[0-3])') THEN 'B_extra'
        WHEN regexp_full_match(feature, 'mcc[0-9]+_(morning_ratio|afternoon_ratio|evening_ratio|night_ratio|weekend_ratio|q25|q75|median)') THEN 'C_mcc_time'
        WHEN regexp_full_match(feature, 'mcc[0-9]+_(neg_ratio|max_amount|amount_cv|cnt_ratio)') THEN 'D_mcc_depth'
        WHEN feature IN (SELECT f FROM hol) THEN 'E_holiday'
        WHEN feature IN ('mcc_gender_diff_mean', 'mcc_gender_diff_std', 'mcc_male_sim_mean', 'mcc_female_sim_mean',
                         'mcc_gender_diff_amt_wt', 'tr_gender_diff_mean', 'tr_gender_diff_std', 'tr_male_sim_mean',
                         'tr_female_sim_mean') THEN 'F_gender_emb'
        ELSE 'A_base' END AS grp FROM top)
SELECT x.grp, CAST(count(g.grp) AS BIGINT) AS n
FROM (VALUES ('A_base'), ('B_extra'), ('C_mcc_time'), ('D_mcc_depth'), ('E_holiday'), ('F_gender_emb')) x(grp)
LEFT JOIN g ON g.grp = x.grp GROUP BY x.grp
