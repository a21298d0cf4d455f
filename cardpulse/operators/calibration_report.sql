WITH score AS (
  SELECT customer_id, floor(avg(proba) * 1000000 + 0.5)::BIGINT AS millionths FROM model_scores GROUP BY customer_id),
label AS (
  SELECT customer_id, min(gender) AS label FROM card_tx GROUP BY customer_id HAVING count(DISTINCT gender) = 1),
placed AS (
  SELECT least(millionths // 100000, 9) AS band, millionths / 1000000.0 AS score, label
  FROM score LEFT JOIN label USING (customer_id))
SELECT b.band::INT AS band, count(score) AS customers, count(label) AS labelled,
       count(*) FILTER (label = 1) AS positives, avg(score) FILTER (label IS NOT NULL) AS mean_score,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (label = 1) / count(label) END AS positive_rate
FROM range(10) AS b(band) LEFT JOIN placed USING (band)
GROUP BY b.band
