-- Exact ROC AUC of each model's own probabilities on the customers it scored.
WITH lab AS (SELECT customer_id, min(gender) AS label FROM card_tx GROUP BY customer_id),
s AS (SELECT m.model, m.customer_id, m.proba AS score, l.label FROM model_scores m JOIN lab l ON m.customer_id = l.customer_id),
pairs AS (SELECT p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u
          FROM s p JOIN s n ON p.model = n.model AND p.label = 1 AND n.label = 0 GROUP BY p.model),
cnt AS (SELECT model, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY model),
cust AS (SELECT model, count(DISTINCT customer_id) AS customers FROM model_scores GROUP BY model)
SELECT CAST(c.model AS INTEGER) AS model,
       CASE WHEN pos > 0 AND neg > 0 THEN CAST(floor(u / (pos * neg) * 1e4 + 0.5) AS DOUBLE) / 1e4 END AS auc,
       CAST(customers AS BIGINT) AS customers
FROM cust c LEFT JOIN cnt ON c.model = cnt.model LEFT JOIN pairs p ON c.model = p.model
