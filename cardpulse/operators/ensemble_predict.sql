-- Per scored customer: mean probability over their model rows, the class at 0.5 and the row count.
SELECT customer_id, avg(proba) AS proba_mean, CAST(CASE WHEN avg(proba) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       CAST(count(*) AS BIGINT) AS models
FROM model_scores GROUP BY customer_id
