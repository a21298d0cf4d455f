-- Per customer and each of the 60 most frequent training categories: count, mean,
-- sample deviation and share of non-null amounts.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
, top AS (SELECT code FROM (SELECT mcc_code AS code, row_number() OVER (ORDER BY count(*) DESC, mcc_code) AS rk
                          FROM tx WHERE split = 'train' GROUP BY mcc_code) WHERE rk <= 60),
tot AS (SELECT customer_id, count(a) AS n FROM tx GROUP BY 1),
s AS (SELECT customer_id, mcc_code, count(a) AS cnt, avg(a) AS m, stddev_samp(a) AS sd FROM tx GROUP BY 1, 2)
SELECT tot.customer_id, CAST(top.code AS INTEGER) AS mcc_code, CAST(coalesce(s.cnt, 0) AS BIGINT) AS cnt,
       coalesce(s.m, 0)::DOUBLE AS mean, coalesce(s.sd, 0)::DOUBLE AS std,
       coalesce(s.cnt, 0) / (tot.n + 1e-6) AS share
FROM tot CROSS JOIN top LEFT JOIN s ON s.customer_id = tot.customer_id AND s.mcc_code = top.code
