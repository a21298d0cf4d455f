-- Accuracy, precision and recall of the blended class at 0.5 (4 decimals), with confusion counts.
WITH lab AS (SELECT customer_id, min(gender) AS label FROM card_tx GROUP BY customer_id),
blend AS (SELECT customer_id, avg(proba) AS score FROM model_scores GROUP BY customer_id),
sc AS (SELECT b.customer_id, b.score, l.label, CASE WHEN b.score >= 0.5 THEN 1 ELSE 0 END AS prediction
       FROM blend b JOIN lab l ON b.customer_id = l.customer_id),
conf AS (SELECT count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
                count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn, count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn FROM sc),
met AS (SELECT CAST(floor(coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) * 1e4 + 0.5) AS DOUBLE) / 1e4 AS accuracy,
               CAST(floor(coalesce(tp / nullif(tp + fp, 0), 0) * 1e4 + 0.5) AS DOUBLE) / 1e4 AS precision,
               CAST(floor(coalesce(tp / nullif(tp + fn, 0), 0) * 1e4 + 0.5) AS DOUBLE) / 1e4 AS recall,
               CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn FROM conf)
SELECT * FROM met
