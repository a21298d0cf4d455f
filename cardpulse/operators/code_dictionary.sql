-- Per dictionary and training code: the text on its earliest training row by time
-- (null time last; on equal times null text first, then code-point order).
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split, mcc_code_desc, tr_type_desc,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
SELECT 'mcc' AS dict, CAST(mcc_code AS INTEGER) AS code,
       first(mcc_code_desc ORDER BY t ASC NULLS LAST, mcc_code_desc ASC NULLS FIRST) AS description
FROM tx WHERE split = 'train' GROUP BY mcc_code
UNION ALL
SELECT 'tr', CAST(tr_type AS INTEGER),
       first(tr_type_desc ORDER BY t ASC NULLS LAST, tr_type_desc ASC NULLS FIRST)
FROM tx WHERE split = 'train' GROUP BY tr_type
