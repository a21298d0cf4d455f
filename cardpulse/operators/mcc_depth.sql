-- Per customer and each of the 20 most frequent training categories: share of negative
-- rows, largest amount, coefficient of variation and share of all the customer's rows.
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
                          FROM tx WHERE split = 'train' GROUP BY mcc_code) WHERE rk <= 20),
tot AS (SELECT customer_id, count(*) AS n_all FROM tx GROUP BY 1),
s AS (SELECT customer_id, mcc_code, count(*) AS n, count(*) FILTER (WHERE a < 0) AS neg,
             max(a) AS mx, avg(a) AS m, stddev_samp(a) AS sd FROM tx GROUP BY 1, 2)
SELECT tot.customer_id, CAST(top.code AS INTEGER) AS mcc_code,
       coalesce(s.neg / s.n, 0)::DOUBLE AS neg_ratio, coalesce(s.mx, 0)::DOUBLE AS max_amount,
       (coalesce(s.sd, 0) / (abs(coalesce(s.m, 0)) + 1e-6))::DOUBLE AS amount_cv,
       coalesce(s.n / tot.n_all, 0)::DOUBLE AS cnt_ratio
FROM tot CROSS JOIN top LEFT JOIN s ON s.customer_id = tot.customer_id AND s.mcc_code = top.code
