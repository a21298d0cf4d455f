-- Per validation or test customer: mean over their rows of the training map's encoding
-- of the row's category and type; codes unseen in training take the prior.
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
mm AS (SELECT mcc_code, (sum(gender) + 20 * any_value(p.prior)) / (count(*) + 20) AS e FROM tx, p WHERE split = 'train' GROUP BY mcc_code),
tm AS (SELECT tr_type, (sum(gender) + 20 * any_value(p.prior)) / (count(*) + 20) AS e FROM tx, p WHERE split = 'train' GROUP BY tr_type)
SELECT tx.customer_id, avg(coalesce(mm.e, p.prior)) AS mcc_code_te, avg(coalesce(tm.e, p.prior)) AS tr_type_te
FROM tx CROSS JOIN p LEFT JOIN mm ON tx.mcc_code = mm.mcc_code LEFT JOIN tm ON tx.tr_type = tm.tr_type
WHERE tx.split IN ('val', 'test') GROUP BY tx.customer_id
