-- Every test row, unchanged, with its customer's blended class and probability (6 decimals).
WITH blend AS (SELECT customer_id, avg(proba) AS m FROM model_scores GROUP BY customer_id)
SELECT t.*, CAST(CASE WHEN b.m >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       CAST(floor(b.m * 1e6 + 0.5) AS DOUBLE) / 1e6 AS prediction_proba
FROM card_tx t LEFT JOIN blend b ON t.customer_id = b.customer_id WHERE t.split = 'test'
