-- Per dictionary and training code: rows, label sum, the prior (mean label over
-- distinct training customers) and the smoothed encoding (label_sum + 20 prior) / (rows + 20).
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
, p AS (SELECT avg(g) AS prior FROM (SELECT customer_id, min(gender)::DOUBLE AS g FROM tx WHERE split = 'train' GROUP BY 1)),
m AS (SELECT 'mcc' AS dict, mcc_code AS code, count(*) AS rows, sum(gender) AS ls FROM tx WHERE split = 'train' GROUP BY mcc_code
      UNION ALL SELECT 'tr', tr_type, count(*), sum(gender) FROM tx WHERE split = 'train' GROUP BY tr_type)
SELECT dict, CAST(code AS INTEGER) AS code, CAST(rows AS BIGINT) AS rows, CAST(ls AS BIGINT) AS label_sum,
       p.prior AS prior, (ls + 20 * p.prior) / (rows + 20) AS encoding
FROM m, p
