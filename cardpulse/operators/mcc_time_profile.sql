-- Per customer and each of the 20 most frequent training categories: day-part and
-- weekend shares over valid-time rows and exact amount quartiles within the category.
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
tot AS (SELECT DISTINCT customer_id FROM tx),
s AS (SELECT customer_id, mcc_code,
             avg(CASE WHEN hour(t) BETWEEN 6 AND 11 THEN 1.0 ELSE 0.0 END) FILTER (WHERE t IS NOT NULL) AS mo,
             avg(CASE WHEN hour(t) BETWEEN 12 AND 17 THEN 1.0 ELSE 0.0 END) FILTER (WHERE t IS NOT NULL) AS af,
             avg(CASE WHEN hour(t) BETWEEN 18 AND 22 THEN 1.0 ELSE 0.0 END) FILTER (WHERE t IS NOT NULL) AS ev,
             avg(CASE WHEN hour(t) = 23 OR hour(t) < 6 THEN 1.0 ELSE 0.0 END) FILTER (WHERE t IS NOT NULL) AS ni,
             avg(CASE WHEN isodow(t) >= 6 THEN 1.0 ELSE 0.0 END) FILTER (WHERE t IS NOT NULL) AS wk,
             quantile_cont(a, 0.25) AS q25, quantile_cont(a, 0.5) AS q50, quantile_cont(a, 0.75) AS q75
      FROM tx GROUP BY 1, 2)
SELECT tot.customer_id, CAST(top.code AS INTEGER) AS mcc_code,
       coalesce(mo, 0)::DOUBLE AS morning_ratio, coalesce(af, 0)::DOUBLE AS afternoon_ratio,
       coalesce(ev, 0)::DOUBLE AS evening_ratio, coalesce(ni, 0)::DOUBLE AS night_ratio,
       coalesce(wk, 0)::DOUBLE AS weekend_ratio, coalesce(q25, 0)::DOUBLE AS q25,
       coalesce(q50, 0)::DOUBLE AS median, coalesce(q75, 0)::DOUBLE AS q75
FROM tot CROSS JOIN top LEFT JOIN s ON s.customer_id = tot.customer_id AND s.mcc_code = top.code
