-- Per customer: mean and sample deviation of the days between consecutive valid times.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
, v AS (SELECT customer_id, epoch_us(t) AS us FROM tx WHERE t IS NOT NULL),
g AS (SELECT customer_id, (us - lag(us) OVER (PARTITION BY customer_id ORDER BY us)) / 86400000000.0 AS gap FROM v),
s AS (SELECT customer_id, avg(gap) AS m, stddev_samp(gap) AS sd FROM g GROUP BY customer_id)
SELECT c.customer_id, coalesce(s.m, 0)::DOUBLE AS avg_days_between_tx, coalesce(s.sd, 0)::DOUBLE AS std_days_between_tx
FROM (SELECT DISTINCT customer_id FROM tx) c LEFT JOIN s ON c.customer_id = s.customer_id
