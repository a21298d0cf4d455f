-- Codes of the validation and test splits that have no training rows, with rows and customers.
WITH tx AS (
  SELECT customer_id, mcc_code, tr_type, gender, split,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         CASE WHEN regexp_full_match(tr_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND substr(tr_datetime, 1, 4) <> '0000'
              THEN try_strptime(tr_datetime, '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN term_id IS NULL THEN 1 ELSE 0 END AS term_missing
  FROM card_tx
)
SELECT split, 'mcc' AS dict, CAST(mcc_code AS INTEGER) AS code, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM tx WHERE split IN ('val', 'test') AND mcc_code NOT IN (SELECT mcc_code FROM tx WHERE split = 'train')
GROUP BY split, mcc_code
UNION ALL
SELECT split, 'tr', CAST(tr_type AS INTEGER), CAST(count(*) AS BIGINT), CAST(count(DISTINCT customer_id) AS BIGINT)
FROM tx WHERE split IN ('val', 'test') AND tr_type NOT IN (SELECT tr_type FROM tx WHERE split = 'train')
GROUP BY split, tr_type
